-- Every run with the run before it.
-- uses: runs_with_alerts
SELECT run_timestamp, lag(run_timestamp) OVER (ORDER BY run_timestamp) AS previous_run
FROM runs_with_alerts
