-- The rows of both bronze tables.
-- uses: change_records
SELECT source_table, op, ts_ms, source_lsn, before_json, after_json, kafka_value AS value_json,
    kafka_topic, kafka_partition, kafka_offset, kafka_timestamp
FROM change_records
WHERE kafka_value IS NOT NULL
