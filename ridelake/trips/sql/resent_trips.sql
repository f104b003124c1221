-- The trips with several valid records.
-- uses: typed_trips
SELECT vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
    count(*) AS record_count,
    count(DISTINCT kafka_partition) AS partition_count,
    count(DISTINCT total_amount) AS distinct_totals,
    min(kafka_timestamp) AS first_sent,
    max(kafka_timestamp) AS last_sent,
    min(kafka_partition) AS kept_partition,
    first(kafka_offset ORDER BY kafka_partition, kafka_offset DESC) AS kept_offset,
    first(total_amount ORDER BY kafka_partition, kafka_offset DESC) AS kept_total
FROM typed_trips
WHERE fault IS NULL
GROUP BY ALL
HAVING record_count > 1
