-- The rows of the gold trip table.
-- uses: trip_silver
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, pickup_zone,
    count(*) AS trip_count,
    avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance,
    sum(total_amount) AS total_revenue
FROM trip_silver
GROUP BY ALL
