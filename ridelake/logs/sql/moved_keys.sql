-- The keys that occur in several partitions of their log.
-- uses: log_rows
SELECT log_name, kafka_key, kafka_partition,
    min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
    min(kafka_timestamp) AS first_sent, max(kafka_timestamp) AS last_sent,
    partition_count
FROM log_rows JOIN (
    SELECT log_name, kafka_key, count(DISTINCT kafka_partition) AS partition_count
    FROM log_rows
    GROUP BY log_name, kafka_key
) USING (log_name, kafka_key)
WHERE partition_count > 1
GROUP BY log_name, kafka_key, kafka_partition, partition_count
