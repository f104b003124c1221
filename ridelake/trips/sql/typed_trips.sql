-- Every bronze row with silver's types and zone names, and the first check that it fails.
-- uses: trip_bronze, trip_documents
WITH converted AS (
    SELECT
        try_cast(trunc(COLUMNS('ID$|passenger_count|payment_type')) AS INTEGER),
        list_filter(
            [COLUMNS('distance|amount|extra|tax|surcharge|fee')], lambda v: isfinite(v)
        )[1],
        try_strptime(
            regexp_extract(COLUMNS('^tpep'), '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$'),
            '%Y-%m-%dT%H:%M:%S'
        ),
        store_and_fwd_flag,
        COLUMNS('^kafka')
    FROM trip_bronze
)
SELECT VendorID AS vendor_id,
    tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    passenger_count, trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag,
    PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount,
    congestion_surcharge, airport_fee, cbd_congestion_fee,
    pickup.zone_name AS pickup_zone, dropoff.zone_name AS dropoff_zone,
    kafka_partition, kafka_offset, converted.kafka_timestamp, is_old,
    CASE
        WHEN pickup_datetime IS NULL THEN 'pickup_time'
        WHEN dropoff_datetime IS NULL THEN 'dropoff_time'
        WHEN fare_amount IS NULL OR fare_amount < 0 THEN 'fare'
        WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'distance'
        WHEN passenger_count IS NULL OR passenger_count NOT BETWEEN 1 AND 8 THEN 'passengers'
    END AS fault
FROM converted
    JOIN trip_documents USING (kafka_partition, kafka_offset)
    LEFT JOIN zone_lookup AS pickup ON pickup.location_id = PULocationID
    LEFT JOIN zone_lookup AS dropoff ON dropoff.location_id = DOLocationID
