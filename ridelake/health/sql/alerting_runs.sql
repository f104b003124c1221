-- The runs that raised an alert, where a missing event count proves no silence.
-- uses: runs_with_alerts
WITH judged AS (
    SELECT run_timestamp, silver_pg_delta,
        events_c + events_u + events_d + events_r AS total_events,
        processing_lag_seconds, drift_alert,
        if(total_events IS NULL, NULL, silence_alert) AS silence_alert,
        lag_alert
    FROM runs_with_alerts
)
SELECT * FROM judged
WHERE coalesce(drift_alert, silence_alert, lag_alert) IS NOT NULL
ORDER BY run_timestamp DESC
