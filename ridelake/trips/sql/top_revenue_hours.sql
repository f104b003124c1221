-- The ten gold rows with the highest revenue.
-- uses: trip_gold
SELECT
    (row_number() OVER (
        ORDER BY round(total_revenue, 2) DESC, pickup_hour, pickup_zone NULLS LAST
    ))::INTEGER AS revenue_rank,
    *
FROM trip_gold
WHERE total_revenue IS NOT NULL
QUALIFY revenue_rank <= 10
