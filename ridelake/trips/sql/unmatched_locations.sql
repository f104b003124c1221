-- The locations that get no zone name.
-- uses: trip_silver
WITH ends AS (
    SELECT 'pickup' AS trip_end, pu_location_id AS location_id, total_amount FROM trip_silver
    UNION ALL SELECT 'dropoff', do_location_id, total_amount FROM trip_silver
)
SELECT trip_end, ends.location_id,
    CASE
        WHEN ends.location_id IS NULL THEN 'no_id'
        WHEN zones.location_id IS NULL THEN 'not_in_lookup'
        ELSE 'no_name'
    END AS reason,
    count(*) AS trip_count,
    sum(total_amount) AS total_revenue
FROM ends LEFT JOIN zone_lookup AS zones ON zones.location_id = ends.location_id
WHERE zone_name IS NULL
GROUP BY ALL
