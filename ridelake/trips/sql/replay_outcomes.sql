-- What becomes of each reject when times and numbers are read leniently.
-- uses: trip_rejects, trip_documents, trip_silver
WITH lenient AS (
    SELECT kafka_partition, kafka_offset,
        list_transform(
            json_extract(document, [
                'VendorID', 'PULocationID', 'DOLocationID', 'passenger_count',
                'trip_distance', 'fare_amount', 'total_amount'
            ]),
            lambda v: list_filter([CASE
                WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    OR regexp_full_match(v ->> '$', '-?[0-9]+([.][0-9]+)?')
                THEN try_cast(v ->> '$' AS DOUBLE)
            END], lambda x: isfinite(x))[1]
        ) AS n,
        list_transform(
            json_extract_string(document, ['tpep_pickup_datetime', 'tpep_dropoff_datetime']),
            lambda t: CASE
                WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?Z?')
                THEN try_strptime(t[:10] || t[12:19], '%Y-%m-%d%H:%M:%S')
            END
        ) AS times
    FROM trip_documents SEMI JOIN trip_rejects USING (kafka_partition, kafka_offset)
), valid AS (
    SELECT kafka_partition, kafka_offset,
        try_cast(trunc(n[1]) AS INTEGER) AS vendor_id,
        times[1] AS pickup_datetime, times[2] AS dropoff_datetime,
        try_cast(trunc(n[2]) AS INTEGER) AS pu_location_id,
        try_cast(trunc(n[3]) AS INTEGER) AS do_location_id,
        n[6] AS fare_amount, n[7] AS total_amount,
        (vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id)::VARCHAR AS trip
    FROM lenient
    WHERE list_count(times) = 2 AND n[6] >= 0 AND n[5] > 0 AND trunc(n[4]) BETWEEN 1 AND 8
)
SELECT kafka_partition, kafka_offset,
    CASE
        WHEN trip IS NULL THEN 'rejected'
        WHEN trip IN (
            SELECT (vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id)::VARCHAR
            FROM trip_silver
        ) THEN 'known'
        WHEN row_number() OVER (PARTITION BY trip ORDER BY kafka_partition, kafka_offset DESC) = 1
            THEN 'added'
        ELSE 'superseded'
    END AS outcome,
    valid.* EXCLUDE (kafka_partition, kafka_offset, trip),
    zone_name AS pickup_zone
FROM trip_rejects
    LEFT JOIN valid USING (kafka_partition, kafka_offset)
    LEFT JOIN zone_lookup ON location_id = pu_location_id
