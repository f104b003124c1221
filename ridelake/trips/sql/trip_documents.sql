-- Every record of the trip log once, with its value as JSON and whether a mark covers it.
SELECT kafka_partition, kafka_offset, kafka_key, kafka_value,
    timezone('UTC', kafka_timestamp) AS kafka_timestamp,
    CASE WHEN json_valid(kafka_value) AND regexp_matches(kafka_value, '^\s*\{')
        THEN kafka_value::JSON END AS document,
    coalesce(kafka_offset <= max_offset, false) AS is_old
FROM (SELECT DISTINCT * FROM trip_log)
    LEFT JOIN (SELECT * FROM offset_marks WHERE log_name = 'trip_log') USING (kafka_partition)
