-- Per range of 256 ids, the rows of a mirror and its source table, and whether none differs.
-- A range in which one does is replaced by its ranges of 4 ids.
-- uses: live_changes, mirror_disagreements
WITH sightings (source_table, id, side) AS (
    SELECT source_table, id, 'silver' FROM live_changes
    UNION ALL SELECT 'customers', id, 'source' FROM source_customers
    UNION ALL SELECT 'drivers', id, 'source' FROM source_drivers
    UNION ALL SELECT source_table, id, 'differs' FROM mirror_disagreements
), sized AS (
    SELECT *,
        if(bool_or(side = 'differs') OVER (PARTITION BY source_table, id >> 8), 3, 255)::BIGINT AS more
    FROM sightings
)
SELECT source_table, id & ~more AS first_id, first_id + more AS last_id,
    count(*) FILTER (side = 'silver') AS silver_rows,
    count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'differs') = 0 AS agrees
FROM sized
GROUP BY source_table, first_id, more
