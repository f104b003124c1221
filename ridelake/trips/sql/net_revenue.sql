-- Each vendor's daily revenue before and after refunds.
-- uses: typed_trips, trip_silver
WITH refunded AS (
    SELECT * FROM typed_trips
    WHERE fault = 'fare' AND fare_amount < 0 AND total_amount < 0
    QUALIFY row_number() OVER (
        PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id
        ORDER BY kafka_partition, kafka_offset DESC
    ) = 1
)
SELECT coalesce(t.vendor_id, r.vendor_id) AS vendor_id,
    coalesce(t.pickup_datetime, r.pickup_datetime)::DATE AS pickup_date,
    count(t.kafka_offset) AS trip_count,
    count(r.kafka_offset) FILTER (t.kafka_offset IS NOT NULL) AS refunded_trips,
    count(r.kafka_offset) FILTER (t.kafka_offset IS NULL) AS unmatched_refunds,
    coalesce(sum(t.total_amount), 0) AS gross_revenue,
    coalesce(sum(-r.total_amount) FILTER (t.kafka_offset IS NOT NULL), 0) AS refunds,
    gross_revenue - refunds AS net_revenue
FROM trip_silver AS t FULL JOIN refunded AS r
    ON t.pickup_datetime = r.pickup_datetime
    AND t.dropoff_datetime = r.dropoff_datetime
    AND t.vendor_id IS NOT DISTINCT FROM r.vendor_id
    AND t.pu_location_id IS NOT DISTINCT FROM r.pu_location_id
    AND t.do_location_id IS NOT DISTINCT FROM r.do_location_id
GROUP BY 1, 2
