-- The changes that don't fit their row's life cycle.
-- uses: changes
WITH placed AS (
    SELECT *, lag({'op': op, 'ts_ms': ts_ms, 'lsn': source_lsn}) OVER life AS earlier
    FROM changes
    WHERE ts_ms IS NOT NULL AND source_lsn IS NOT NULL
    WINDOW life AS (PARTITION BY source_table, id ORDER BY place)
)
SELECT source_table, kafka_partition, kafka_offset, id, op,
    CASE
        WHEN earlier.ts_ms = ts_ms AND earlier.lsn = source_lsn THEN 'resent'
        WHEN op IN ('u', 'd') AND earlier IS NULL THEN 'no_create'
        WHEN op IN ('u', 'd') AND earlier.op = 'd' THEN 'after_delete'
        WHEN op = 'c' AND earlier.op IN ('c', 'u', 'r') THEN 'create_on_live'
    END AS anomaly
FROM placed
WHERE anomaly IS NOT NULL
UNION ALL
SELECT source_table, kafka_partition, kafka_offset, id, op, 'no_position'
FROM changes
WHERE ts_ms IS NULL OR source_lsn IS NULL
