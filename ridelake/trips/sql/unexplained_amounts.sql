-- Per vendor, the differences between a trip's total and the sum of its parts.
-- uses: trip_silver
SELECT vendor_id,
    round(100 * (total_amount - list_sum([
        fare_amount, tip_amount, tolls_amount,
        extra, mta_tax, congestion_surcharge, airport_fee, cbd_congestion_fee
    ]))) AS gap_cents,
    count(*) AS trip_count,
    min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup
FROM trip_silver
WHERE gap_cents <> 0
GROUP BY vendor_id, gap_cents
