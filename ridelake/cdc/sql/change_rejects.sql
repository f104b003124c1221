-- The records with a value that are no change.
-- uses: change_records
SELECT source_table, kafka_partition, kafka_offset,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN json_type(document, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
        WHEN coalesce(op, '') NOT IN ('c', 'u', 'r', 'd') THEN 'unknown_op'
        WHEN id IS NULL THEN 'no_id'
    END AS reason,
    kafka_value
FROM change_records
WHERE kafka_value IS NOT NULL AND reason IS NOT NULL
