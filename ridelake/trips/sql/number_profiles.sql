-- Missing values, signs and range of every numeric bronze column. One blank row that counts
-- nowhere keeps the columns of an empty table in the result.
-- uses: trip_bronze
SELECT column_name,
    count(kafka_offset) FILTER (v IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(v)) AS nan_count,
    count(*) FILTER (isfinite(v)) AS value_count,
    count(*) FILTER (isfinite(v) AND v < 0) AS negative_count,
    count(*) FILTER (v = 0) AS zero_count,
    min(v) FILTER (isfinite(v)) AS min_value,
    max(v) FILTER (isfinite(v)) AS max_value,
    avg(v) FILTER (isfinite(v)) AS mean_value
FROM (FROM trip_bronze UNION ALL BY NAME SELECT NULL AS kafka_offset) UNPIVOT INCLUDE NULLS (
    v FOR column_name IN (
        VendorID, passenger_count, trip_distance, RatecodeID, PULocationID, DOLocationID,
        payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount,
        congestion_surcharge, airport_fee, cbd_congestion_fee
    )
)
GROUP BY column_name
