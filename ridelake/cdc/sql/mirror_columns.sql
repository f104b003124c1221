-- The columns of both mirrors after one merge of the whole log.
-- uses: live_changes
WITH declared AS (
    SELECT 'customers' AS source_table,
        unnest(['id', 'name', 'email', 'country', 'created_at']) AS column_name
    UNION ALL SELECT 'drivers',
        unnest(['id', 'name', 'license_number', 'rating', 'city', 'active', 'created_at'])
), entries AS (
    SELECT source_table, entry.key AS column_name,
        CASE source_table || '.' || entry.key
            WHEN 'drivers.rating' THEN rating IS NOT NULL
            WHEN 'drivers.active' THEN active IS NOT NULL
            ELSE entry.type <> 'NULL'
        END AS filled
    FROM live_changes, json_each(image) AS entry
    WHERE regexp_full_match(entry.key, '[A-Za-z_][A-Za-z0-9_]*') AND entry.key <> 'id'
    UNION ALL SELECT source_table, 'id', true FROM live_changes
), names AS (
    SELECT *, false AS is_added FROM declared
    UNION ALL SELECT DISTINCT source_table, column_name, true FROM entries
), kept AS (
    SELECT * FROM names
    QUALIFY row_number() OVER (
        PARTITION BY source_table, lower(column_name) ORDER BY is_added, column_name
    ) = 1
)
SELECT source_table, column_name,
    CASE
        WHEN column_name = 'id' THEN 'bigint'
        WHEN source_table = 'drivers' AND column_name = 'rating' THEN 'double'
        WHEN source_table = 'drivers' AND column_name = 'active' THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    is_added,
    (row_number() OVER (
        PARTITION BY source_table ORDER BY column_name <> 'id', column_name
    ))::INTEGER AS merge_position,
    count(*) FILTER (filled) AS filled_rows
FROM kept LEFT JOIN entries USING (source_table, column_name)
GROUP BY source_table, column_name, is_added
