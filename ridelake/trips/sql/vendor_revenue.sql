-- Each vendor's daily revenue by payment type and component.
-- uses: trip_silver
SELECT vendor_id, pickup_datetime::DATE AS pickup_date, payment_type,
    count(*) AS trip_count,
    sum(fare_amount) AS fares,
    coalesce(sum(tip_amount), 0) AS tips,
    coalesce(sum(tolls_amount), 0) AS tolls,
    sum(list_sum([0, extra, mta_tax, congestion_surcharge, airport_fee, cbd_congestion_fee]))
        AS surcharges,
    coalesce(sum(total_amount), 0) AS total_revenue,
    tips / nullif(fares, 0) AS tip_rate
FROM trip_silver
GROUP BY vendor_id, pickup_date, payment_type
