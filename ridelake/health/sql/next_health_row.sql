-- The health row of a run at the default run time.
-- uses: change_bronze, row_count_drift
WITH last_run AS (
    SELECT epoch_us(max(run_timestamp)) // 1000000 * 1000 AS last_ms FROM health_log
), bronze AS (
    SELECT source_table, ts_ms, CASE WHEN last_ms IS NULL OR ts_ms > last_ms THEN op END AS new_op
    FROM change_bronze, last_run
), total AS (
    SELECT * FROM row_count_drift WHERE scope = 'total'
)
SELECT TIMESTAMP '2025-03-31' AS run_timestamp,
    count(*) FILTER (new_op = 'c') AS events_c,
    count(*) FILTER (new_op = 'u') AS events_u,
    count(*) FILTER (new_op = 'd') AS events_d,
    count(*) FILTER (new_op = 'r') AS events_r,
    count(*) AS bronze_row_count,
    (SELECT silver_rows FROM total) AS silver_row_count,
    count(*) - (SELECT silver_rows FROM total) AS bronze_silver_delta,
    (SELECT delta FROM total) AS silver_pg_delta,
    count(*) FILTER (new_op = 'c' AND source_table = 'customers') AS new_customers,
    count(*) FILTER (new_op = 'u' AND source_table = 'customers') AS updated_customers,
    count(*) FILTER (new_op = 'd' AND source_table = 'customers') AS deleted_customers,
    (epoch_ms(run_timestamp) - coalesce(max(ts_ms), 0)) / 1000 AS processing_lag_seconds
FROM bronze
