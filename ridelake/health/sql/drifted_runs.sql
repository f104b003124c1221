-- The runs with drift.
-- uses: runs_with_alerts
SELECT run_timestamp, silver_row_count, silver_pg_delta, drift_alert
FROM runs_with_alerts
WHERE drift_alert IS NOT NULL
ORDER BY run_timestamp DESC
