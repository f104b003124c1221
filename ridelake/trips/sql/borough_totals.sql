-- Totals per day and borough, per day, per borough and overall.
-- uses: trip_silver
WITH trips AS (
    SELECT *, pickup_datetime::DATE AS pickup_date
    FROM trip_silver LEFT JOIN zone_lookup ON location_id = pu_location_id
), grains AS (
    SELECT 'day_borough' AS grain, * FROM trips
    UNION ALL SELECT 'day', * REPLACE (NULL AS borough) FROM trips
    UNION ALL SELECT 'borough', * REPLACE (NULL AS pickup_date) FROM trips
    UNION ALL SELECT 'total', * REPLACE (NULL AS pickup_date, NULL AS borough) FROM trips
)
SELECT grain, pickup_date, borough,
    count(*) AS trip_count,
    avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance,
    sum(total_amount) AS total_revenue
FROM grains
GROUP BY ALL
