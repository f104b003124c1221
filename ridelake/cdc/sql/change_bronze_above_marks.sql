-- The bronze rows that the offset marks don't cover.
-- uses: change_records
SELECT source_table, kafka_partition, kafka_offset, kafka_timestamp, op, ts_ms, source_lsn
FROM change_records
WHERE kafka_value IS NOT NULL AND NOT is_old
