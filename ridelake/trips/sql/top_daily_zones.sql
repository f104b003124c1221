-- Each day's five best pickup zones by revenue.
-- uses: trip_silver
WITH zone_days AS (
    SELECT pickup_datetime::DATE AS pickup_date, pickup_zone,
        count(*) AS trip_count,
        avg(fare_amount) AS avg_fare,
        coalesce(sum(total_amount), 0) AS total_revenue
    FROM trip_silver
    GROUP BY ALL
)
SELECT pickup_date,
    (row_number() OVER (
        PARTITION BY pickup_date ORDER BY round(total_revenue, 2) DESC, pickup_zone NULLS LAST
    ))::INTEGER AS revenue_rank,
    pickup_zone, trip_count, avg_fare, total_revenue,
    total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY pickup_date), 0) AS revenue_share
FROM zone_days
QUALIFY revenue_rank <= 5
