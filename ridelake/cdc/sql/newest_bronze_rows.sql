-- The bronze row with the highest offset in each log.
-- uses: change_bronze
SELECT source_table, op, kafka_partition, kafka_offset, left(after_json, 80) AS after_json_excerpt
FROM change_bronze
QUALIFY row_number() OVER (
    PARTITION BY source_table ORDER BY kafka_offset DESC, kafka_partition
) = 1
