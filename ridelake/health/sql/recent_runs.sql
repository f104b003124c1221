-- The twenty newest runs.
-- uses: runs_with_alerts
SELECT run_timestamp, silver_row_count, silver_pg_delta, processing_lag_seconds
FROM runs_with_alerts
ORDER BY run_timestamp DESC
LIMIT 20
