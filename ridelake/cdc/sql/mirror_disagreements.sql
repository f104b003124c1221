-- The ids on which a mirror and its source table differ.
-- uses: live_changes, decoded_drivers
WITH compared AS (
    SELECT 'customers' AS source_table, id, m.id AS mirror_id, s.id AS source_id, concat_ws(',',
        CASE WHEN m.country IS DISTINCT FROM s.country THEN 'country' END,
        CASE WHEN epoch_us(m.decoded_created_at) IS DISTINCT FROM epoch_us(s.created_at)
            THEN 'created_at' END,
        CASE WHEN m.email IS DISTINCT FROM s.email THEN 'email' END,
        CASE WHEN m.name IS DISTINCT FROM s.name THEN 'name' END,
        CASE WHEN m.phone IS DISTINCT FROM s.phone THEN 'phone' END
    ) AS names
    FROM (SELECT * FROM live_changes WHERE source_table = 'customers') AS m
        FULL JOIN source_customers AS s USING (id)
    UNION ALL
    SELECT 'drivers', id, m.id, s.id, concat_ws(',',
        CASE WHEN m.active IS DISTINCT FROM s.active THEN 'active' END,
        CASE WHEN m.city IS DISTINCT FROM s.city THEN 'city' END,
        CASE WHEN epoch_us(m.created_at) IS DISTINCT FROM epoch_us(s.created_at)
            THEN 'created_at' END,
        CASE WHEN m.license_number IS DISTINCT FROM s.license_number THEN 'license_number' END,
        CASE WHEN m.name IS DISTINCT FROM s.name THEN 'name' END,
        CASE WHEN m.rating IS DISTINCT FROM s.rating THEN 'rating' END
    )
    FROM decoded_drivers AS m FULL JOIN source_drivers AS s USING (id)
)
SELECT source_table, id,
    CASE
        WHEN mirror_id IS NULL THEN 'missing_in_silver'
        WHEN source_id IS NULL THEN 'missing_in_source'
        WHEN names <> '' THEN 'different'
    END AS status,
    CASE WHEN status = 'different' THEN names END AS differing_columns
FROM compared
WHERE status IS NOT NULL
