-- Each gold row beside its zone's last 24 hours and the same hour a week before.
-- uses: trip_gold
SELECT g.pickup_hour, g.pickup_zone, g.trip_count,
    (sum(g.trip_count) OVER last_day)::BIGINT AS trips_24h,
    coalesce(sum(g.total_revenue) OVER last_day, 0) AS revenue_24h,
    coalesce(earlier.trip_count, 0) AS trips_week_before,
    g.trip_count / earlier.trip_count AS week_ratio
FROM trip_gold AS g LEFT JOIN trip_gold AS earlier
    ON earlier.pickup_zone IS NOT DISTINCT FROM g.pickup_zone
    AND earlier.pickup_hour = g.pickup_hour - INTERVAL 168 HOURS
WINDOW last_day AS (
    PARTITION BY g.pickup_zone ORDER BY g.pickup_hour RANGE INTERVAL 23 HOURS PRECEDING
)
