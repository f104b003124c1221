-- Every id that was ever deleted, followed through tombstone, mirror and source.
-- uses: change_records, changes
WITH tombstones AS (
    SELECT DISTINCT source_table, try(kafka_key ->> '$.payload.id') AS id_text
    FROM change_records
    WHERE kafka_value IS NULL
), source_ids AS (
    SELECT 'customers' AS source_table, id FROM source_customers
    UNION ALL SELECT 'drivers', id FROM source_drivers
), deleted AS (
    SELECT source_table, id, id::VARCHAR AS id_text,
        count(*) FILTER (op = 'd') AS delete_count,
        max(ts_ms) FILTER (op = 'd') AS last_delete_ts_ms,
        max_by(op, place) <> 'd' AS in_silver
    FROM changes
    GROUP BY source_table, id
    HAVING delete_count > 0
)
SELECT source_table, id, delete_count, last_delete_ts_ms,
    tombstones.id_text IS NOT NULL AS has_tombstone,
    in_silver,
    source_ids.id IS NOT NULL AS in_source,
    CASE
        WHEN in_silver AND in_source THEN 'restored'
        WHEN in_silver OR in_source THEN 'mismatch'
        ELSE 'gone'
    END AS status
FROM deleted
    LEFT JOIN tombstones USING (source_table, id_text)
    LEFT JOIN source_ids USING (source_table, id)
