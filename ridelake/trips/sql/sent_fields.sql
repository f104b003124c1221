-- Every top-level field that occurs in the trip log.
-- uses: trip_documents
WITH declared AS (
    SELECT unnest([
        'VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
        'trip_distance', 'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID',
        'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
        'total_amount', 'congestion_surcharge', 'airport_fee', 'cbd_congestion_fee'
    ]) AS name
), fields AS (
    SELECT field_name,
        count(*) AS record_count,
        count(DISTINCT kafka_key) AS sender_count,
        min(kafka_timestamp) AS first_sent,
        max(kafka_timestamp) AS last_sent
    FROM (SELECT *, unnest(json_keys(document)) AS field_name FROM trip_documents)
    GROUP BY field_name
)
SELECT field_name,
    CASE
        WHEN field_name IN (SELECT name FROM declared) THEN 'declared'
        WHEN lower(field_name) IN (SELECT lower(name) FROM declared) THEN 'case_variant'
        ELSE 'unknown'
    END AS status,
    record_count, sender_count, first_sent, last_sent
FROM fields
