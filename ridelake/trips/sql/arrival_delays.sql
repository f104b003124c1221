-- How late each vendor's trips reach the log.
-- uses: typed_trips
WITH trips AS (
    SELECT vendor_id, (epoch_us(min(kafka_timestamp)) - epoch_us(dropoff_datetime)) / 1e6 AS delay
    FROM typed_trips
    WHERE fault IS NULL
    GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id
)
SELECT vendor_id,
    CASE
        WHEN delay > 86400 THEN 'later'
        WHEN delay > 3600 THEN 'within_day'
        WHEN delay > 900 THEN 'within_hour'
        WHEN delay >= 0 THEN 'on_time'
        ELSE 'early'
    END AS delay_class,
    count(*) AS trip_count,
    avg(delay) AS avg_delay_seconds,
    max(delay) AS max_delay_seconds
FROM trips
GROUP BY ALL
