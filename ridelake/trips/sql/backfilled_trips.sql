-- The silver trips, and the valid trips that only the file has.
-- uses: trip_silver, typed_file_trips
WITH candidates AS (
    SELECT *, 'log' AS origin FROM trip_silver
    UNION ALL BY NAME
    SELECT t.*, pickup.zone_name AS pickup_zone, dropoff.zone_name AS dropoff_zone, 'file' AS origin
    FROM typed_file_trips AS t
        LEFT JOIN zone_lookup AS pickup ON pickup.location_id = pu_location_id
        LEFT JOIN zone_lookup AS dropoff ON dropoff.location_id = do_location_id
    WHERE fare_amount >= 0 AND trip_distance > 0 AND passenger_count BETWEEN 1 AND 8
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
    trip_distance, fare_amount, total_amount, pickup_zone, dropoff_zone, origin
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id
    ORDER BY origin = 'file', total_amount DESC NULLS LAST, fare_amount DESC, trip_distance DESC
) = 1
