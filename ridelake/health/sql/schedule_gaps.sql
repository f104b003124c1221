-- The consecutive runs that are more than 17 minutes apart.
-- uses: run_intervals
SELECT previous_run, run_timestamp AS next_run,
    (epoch_us(run_timestamp) - epoch_us(previous_run)) / 1e6 AS gap_seconds,
    epoch_us(run_timestamp) // 900000000 - epoch_us(previous_run) // 900000000 - 1 AS missed_slots
FROM run_intervals
WHERE gap_seconds > 1020
