-- The last change of every id, deletes included.
-- uses: changes
SELECT source_table, id, op, ts_ms, source_lsn, kafka_partition, kafka_offset, place AS change_count
FROM changes
QUALIFY place = max(place) OVER (PARTITION BY source_table, id)
