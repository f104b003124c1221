-- Each borough's hourly trips against the drivers active there when the hour began.
-- uses: trip_silver, changes
WITH demand AS (
    SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, borough, count(*) AS trip_count
    FROM trip_silver JOIN zone_lookup ON location_id = pu_location_id
    WHERE borough IS NOT NULL
    GROUP BY ALL
), shifts AS (
    SELECT city, ts_ms AS from_ms, lead(ts_ms) OVER (PARTITION BY id ORDER BY place) AS until_ms
    FROM changes
    WHERE source_table = 'drivers' AND ts_ms IS NOT NULL
    QUALIFY op <> 'd' AND active
)
SELECT pickup_hour, borough, trip_count,
    count(city) AS active_drivers,
    trip_count / nullif(active_drivers, 0) AS trips_per_driver
FROM demand LEFT JOIN shifts
    ON lower(trim(city, ' ')) = lower(trim(borough, ' '))
    AND from_ms <= epoch_ms(pickup_hour)
    AND epoch_ms(pickup_hour) < coalesce(until_ms, 9223372036854775807)
GROUP BY pickup_hour, borough, trip_count
