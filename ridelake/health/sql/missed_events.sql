-- The events that no health run counted.
-- uses: change_records, run_intervals
SELECT source_table, kafka_partition, kafka_offset, op, ts_ms,
    run_timestamp AS first_seen_run, previous_run
FROM change_records ASOF JOIN run_intervals ON kafka_timestamp <= run_timestamp
WHERE op IN ('c', 'u', 'r', 'd')
    AND previous_run IS NOT NULL
    AND (ts_ms IS NULL OR ts_ms <= epoch_ms(date_trunc('second', previous_run)))
