-- The columns that the envelopes' schemas declare for the after image.
-- uses: change_records
WITH parts AS (
    SELECT source_table, ts_ms, unnest(json_extract(document, '$.schema.fields[*]')) AS part
    FROM change_records
), declared AS (
    SELECT source_table, ts_ms, unnest(json_extract(part, '$.fields[*]')) AS declaration
    FROM parts
    WHERE (part ->> 'field') = 'after'
)
SELECT source_table,
    declaration ->> 'field' AS column_name,
    declaration ->> 'type' AS wire_type,
    declaration ->> 'name' AS logical_type,
    min(ts_ms) AS first_ts_ms,
    max(ts_ms) AS last_ts_ms,
    last_ts_ms IS NOT DISTINCT FROM max(last_ts_ms) OVER (PARTITION BY source_table) AS is_current
FROM declared
GROUP BY source_table, column_name, wire_type, logical_type
