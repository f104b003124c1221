-- Each stretch of consecutive runs that raise one alert.
-- uses: runs_with_alerts
WITH numbered AS (
    SELECT *, row_number() OVER runs AS run_no, lead(run_timestamp) OVER runs AS next_run
    FROM runs_with_alerts
    WINDOW runs AS (ORDER BY run_timestamp)
), raised AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY alert ORDER BY run_no) AS stretch
    FROM (SELECT *, unnest([drift_alert, silence_alert, lag_alert]) AS alert FROM numbered)
    WHERE alert IS NOT NULL
)
SELECT alert,
    min(run_timestamp) AS first_run,
    max(run_timestamp) AS last_run,
    count(*) AS run_count,
    last(next_run ORDER BY run_no) AS cleared_at,
    (epoch_us(cleared_at) - epoch_us(first_run)) / 1e6 AS duration_seconds
FROM raised
GROUP BY alert, stretch
