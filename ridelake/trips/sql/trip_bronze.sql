-- The rows of the bronze trip table.
-- uses: trip_documents
WITH extracted AS (
    SELECT *,
        list_transform(
            json_extract(document, [
                'VendorID', 'passenger_count', 'trip_distance', 'RatecodeID', 'PULocationID',
                'DOLocationID', 'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
                'tolls_amount', 'total_amount', 'congestion_surcharge', 'airport_fee',
                'cbd_congestion_fee'
            ]),
            lambda v: CASE WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN v::DOUBLE END
        ) AS n
    FROM trip_documents
)
SELECT n[1] AS VendorID,
    document ->> 'tpep_pickup_datetime' AS tpep_pickup_datetime,
    document ->> 'tpep_dropoff_datetime' AS tpep_dropoff_datetime,
    n[2] AS passenger_count, n[3] AS trip_distance, n[4] AS RatecodeID,
    document ->> 'store_and_fwd_flag' AS store_and_fwd_flag,
    n[5] AS PULocationID, n[6] AS DOLocationID, n[7] AS payment_type, n[8] AS fare_amount,
    n[9] AS extra, n[10] AS mta_tax, n[11] AS tip_amount, n[12] AS tolls_amount,
    n[13] AS total_amount, n[14] AS congestion_surcharge, n[15] AS airport_fee,
    n[16] AS cbd_congestion_fee,
    kafka_key, kafka_timestamp, kafka_partition, kafka_offset
FROM extracted
