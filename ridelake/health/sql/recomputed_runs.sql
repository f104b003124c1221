-- The figures of every past run. A change is an id's state from when it was sent until a later
-- change was.
-- uses: change_records, changes, run_intervals
WITH reigns AS (
    SELECT op, kafka_timestamp AS since,
        coalesce(min(kafka_timestamp) OVER later, 'infinity') AS until
    FROM changes
    WINDOW later AS (
        PARTITION BY source_table, id ORDER BY place
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
), silver AS (
    SELECT run_timestamp, count(*) AS live_rows
    FROM run_intervals JOIN reigns ON since <= run_timestamp AND run_timestamp < until
    WHERE op <> 'd'
    GROUP BY ALL
), seen AS (
    SELECT run_timestamp, op, ts_ms, kafka_offset
    FROM change_records ASOF JOIN run_intervals ON kafka_timestamp <= run_timestamp
    WHERE kafka_value IS NOT NULL
)
SELECT run_timestamp,
    count(*) FILTER (op = 'c') AS events_c,
    count(*) FILTER (op = 'u') AS events_u,
    count(*) FILTER (op = 'd') AS events_d,
    count(*) FILTER (op = 'r') AS events_r,
    (sum(count(kafka_offset)) OVER so_far)::BIGINT AS bronze_row_count,
    coalesce(live_rows, 0) AS silver_row_count,
    (epoch_ms(date_trunc('second', run_timestamp)) - max(max(ts_ms)) OVER so_far) / 1000
        AS processing_lag_seconds
FROM run_intervals LEFT JOIN seen USING (run_timestamp) LEFT JOIN silver USING (run_timestamp)
GROUP BY run_timestamp, live_rows
WINDOW so_far AS (ORDER BY run_timestamp)
