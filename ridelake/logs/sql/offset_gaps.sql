-- Rows, records and holes in the offsets of every partition.
-- uses: log_rows
WITH records AS (
    SELECT log_name, kafka_partition, kafka_offset,
        count(*) AS copies,
        bool_or(kafka_value IS NULL) AS is_empty,
        kafka_offset - lag(kafka_offset) OVER positions - 1 AS gap
    FROM log_rows
    GROUP BY log_name, kafka_partition, kafka_offset
    WINDOW positions AS (PARTITION BY log_name, kafka_partition ORDER BY kafka_offset)
)
SELECT log_name, kafka_partition,
    sum(copies)::BIGINT AS row_count,
    count(*) AS record_count,
    count(*) FILTER (is_empty) AS empty_records,
    min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gap_count,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
    coalesce(max(gap), 0) AS longest_gap
FROM records
GROUP BY ALL
