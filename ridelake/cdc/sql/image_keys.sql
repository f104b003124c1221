-- Every top-level key of the row images.
-- uses: change_records
SELECT source_table,
    entry.key AS key_name,
    regexp_full_match(entry.key, '[A-Za-z_][A-Za-z0-9_]*') AS is_safe,
    count(*) AS image_count,
    count(*) FILTER (entry.type <> 'NULL') AS value_count,
    min(ts_ms) AS first_ts_ms,
    max(ts_ms) AS last_ts_ms
FROM change_records, json_each(image) AS entry
WHERE op IN ('c', 'u', 'r') AND json_type(image) = 'OBJECT'
GROUP BY ALL
