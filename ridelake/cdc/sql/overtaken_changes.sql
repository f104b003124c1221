-- The changes that sit behind a newer change of the same id in their partition.
-- uses: changes
SELECT source_table, kafka_partition, kafka_offset, id, op, ts_ms,
    max(ts_ms) OVER arrived - ts_ms AS behind_ms,
    op <> 'd' AND coalesce(max(ts_ms) FILTER (op = 'd') OVER arrived > ts_ms, false) AS would_revive
FROM changes
WHERE ts_ms IS NOT NULL
WINDOW arrived AS (PARTITION BY source_table, id, kafka_partition ORDER BY kafka_offset)
QUALIFY behind_ms > 0
