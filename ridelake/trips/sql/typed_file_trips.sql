-- The rows of the trip file whose times are whole seconds, with silver's types.
SELECT try_cast(vendorid AS INTEGER) AS vendor_id,
    timezone('UTC', tpep_pickup_datetime) AS pickup_datetime,
    timezone('UTC', tpep_dropoff_datetime) AS dropoff_datetime,
    try_cast(pulocationid AS INTEGER) AS pu_location_id,
    try_cast(dolocationid AS INTEGER) AS do_location_id,
    CASE WHEN isfinite(trip_distance) THEN trip_distance END AS trip_distance,
    CASE WHEN isfinite(fare_amount) THEN fare_amount END AS fare_amount,
    CASE WHEN isfinite(total_amount) THEN total_amount END AS total_amount,
    passenger_count
FROM trip_records
WHERE epoch_us(tpep_pickup_datetime) % 1000000 = 0 AND epoch_us(tpep_dropoff_datetime) % 1000000 = 0
