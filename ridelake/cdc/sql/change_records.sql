-- Every record of the two change logs once, with its envelope read and whether a mark covers it.
WITH records AS (
    SELECT 'customers' AS source_table, 'customer_log' AS log_name, * FROM customer_log
    UNION BY NAME SELECT 'drivers' AS source_table, 'driver_log' AS log_name, * FROM driver_log
), documents AS (
    SELECT *, CASE WHEN json_valid(kafka_value) THEN kafka_value::JSON END AS document FROM records
), numbered AS (
    SELECT *,
        list_transform(
            json_extract_string(document, [
                '$.payload.ts_ms', '$.payload.source.lsn', '$.payload.source.ts_ms',
                '$.payload.after.id', '$.payload.before.id'
            ]),
            lambda t: CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN try_cast(t AS BIGINT) END
        ) AS integers
    FROM documents
)
SELECT source_table, kafka_topic, kafka_partition, kafka_offset, kafka_key, kafka_value, document,
    timezone('UTC', kafka_timestamp) AS kafka_timestamp,
    document ->> '$.payload.op' AS op,
    nullif((document -> '$.payload.before')::VARCHAR, 'null') AS before_json,
    nullif((document -> '$.payload.after')::VARCHAR, 'null') AS after_json,
    document -> '$.payload.after' AS image,
    integers[1] AS ts_ms,
    integers[2] AS source_lsn,
    integers[3] AS source_ts_ms,
    coalesce(integers[4], integers[5]) AS id,
    coalesce(kafka_offset <= max_offset, false) AS is_old
FROM numbered LEFT JOIN offset_marks USING (log_name, kafka_partition)
