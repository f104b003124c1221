-- Every health row with its alerts.
SELECT * REPLACE (timezone('UTC', run_timestamp) AS run_timestamp),
    CASE WHEN silver_pg_delta <> 0 THEN 'DATA DRIFT' END AS drift_alert,
    CASE WHEN list_sum([0, events_c, events_u, events_d, events_r]) = 0 THEN 'SOURCE DOWN' END
        AS silence_alert,
    CASE WHEN processing_lag_seconds > 300 THEN 'HIGH LAG' END AS lag_alert
FROM health_log
