-- The traffic between every pair of zones.
-- uses: trip_silver
WITH pairs AS (
    SELECT pickup_zone, dropoff_zone,
        count(*) AS trip_count,
        avg(fare_amount) AS avg_fare,
        avg(trip_distance) AS avg_distance,
        sum(total_amount) AS total_revenue,
        median(epoch(dropoff_datetime) - epoch(pickup_datetime))
            FILTER (dropoff_datetime > pickup_datetime) AS median_seconds
    FROM trip_silver
    GROUP BY ALL
)
SELECT pairs.*, coalesce(back.trip_count, 0) AS return_trips
FROM pairs LEFT JOIN pairs AS back
    ON back.pickup_zone IS NOT DISTINCT FROM pairs.dropoff_zone
    AND back.dropoff_zone IS NOT DISTINCT FROM pairs.pickup_zone
