-- Gold, marking the days on which a valid record above the offset marks has its pickup.
-- uses: trip_gold, typed_trips
SELECT *,
    pickup_hour::DATE IN (
        SELECT pickup_datetime::DATE FROM typed_trips WHERE fault IS NULL AND NOT is_old
    ) AS refreshed
FROM trip_gold
