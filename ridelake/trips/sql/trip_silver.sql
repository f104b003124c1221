-- The rows of the silver trip table.
-- uses: typed_trips
SELECT * EXCLUDE (kafka_timestamp, is_old, fault)
FROM typed_trips
WHERE fault IS NULL
QUALIFY row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id
    ORDER BY kafka_partition, kafka_offset DESC
) = 1
