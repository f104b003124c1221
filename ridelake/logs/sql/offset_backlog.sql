-- The bronze records waiting above each partition's mark.
-- uses: log_rows
WITH records AS (
    SELECT DISTINCT log_name, kafka_partition, kafka_offset, kafka_timestamp
    FROM log_rows
    WHERE log_name = 'trip_log' OR kafka_value IS NOT NULL
), judged AS (
    SELECT *, max_offset IS NULL OR kafka_offset > max_offset AS is_new
    FROM records FULL JOIN offset_marks USING (log_name, kafka_partition)
)
SELECT log_name, kafka_partition,
    max_offset AS old_offset,
    coalesce(max(kafka_offset) FILTER (is_new), max_offset) AS new_offset,
    count(*) FILTER (is_new) AS new_records,
    min(kafka_timestamp) FILTER (is_new) AS oldest_new
FROM judged
GROUP BY log_name, kafka_partition, max_offset
