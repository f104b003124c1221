-- The events by op for every quarter hour of capture time.
-- uses: change_records
SELECT source_table, time_bucket(INTERVAL 15 MINUTES, epoch_ms(ts_ms)) AS window_start,
    count(*) FILTER (op = 'c') AS events_c,
    count(*) FILTER (op = 'u') AS events_u,
    count(*) FILTER (op = 'd') AS events_d,
    count(*) FILTER (op = 'r') AS events_r,
    max(ts_ms) AS newest_ts_ms
FROM change_records
WHERE op IN ('c', 'u', 'r', 'd') AND ts_ms IS NOT NULL
GROUP BY ALL
