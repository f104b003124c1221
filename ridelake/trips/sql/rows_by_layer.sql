-- Every bronze row accounted for through silver and gold, per pickup day.
-- uses: typed_trips, trip_silver, trip_gold
WITH layers AS (
    SELECT pickup_datetime, if(fault IS NULL, 'valid', 'rejected') AS layer, 0 AS trips
    FROM typed_trips
    UNION ALL SELECT pickup_datetime, 'silver', 0 FROM trip_silver
    UNION ALL SELECT pickup_hour, 'gold', trip_count FROM trip_gold
)
SELECT pickup_datetime::DATE AS pickup_date,
    count(*) FILTER (layer IN ('valid', 'rejected')) AS bronze_rows,
    count(*) FILTER (layer = 'rejected') AS rejected_rows,
    count(*) FILTER (layer = 'valid') - count(*) FILTER (layer = 'silver') AS superseded_rows,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    count(*) FILTER (layer = 'gold') AS gold_rows,
    sum(trips)::BIGINT AS gold_trips
FROM layers
GROUP BY ALL
