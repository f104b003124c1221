-- The mean lag of the ten newest runs.
WITH newest AS (
    SELECT processing_lag_seconds::DECIMAL(30, 9) AS lag_seconds
    FROM health_log
    QUALIFY row_number() OVER (ORDER BY run_timestamp DESC) <= 10
)
SELECT round(avg(lag_seconds)::DECIMAL(30, 9), 2)::DOUBLE AS avg_lag_seconds FROM newest
