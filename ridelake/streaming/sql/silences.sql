-- The stretches of more than five minutes between two capture times of a source table.
-- uses: change_records
SELECT source_table,
    epoch_ms(lag(ts_ms) OVER signs) AS silent_from,
    epoch_ms(ts_ms) AS silent_until,
    (ts_ms - lag(ts_ms) OVER signs) / 1000 AS silent_seconds
FROM change_records
WHERE ts_ms IS NOT NULL
WINDOW signs AS (PARTITION BY source_table ORDER BY ts_ms)
QUALIFY silent_seconds > 300
