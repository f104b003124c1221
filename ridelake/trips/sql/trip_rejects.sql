-- The trip records that aren't valid.
-- uses: trip_documents, typed_trips
SELECT kafka_partition, kafka_offset,
    CASE
        WHEN kafka_value IS NULL THEN 'no_value' WHEN document IS NULL THEN 'not_json' ELSE fault
    END AS reason,
    kafka_key, kafka_value
FROM trip_documents JOIN typed_trips USING (kafka_partition, kafka_offset)
WHERE fault IS NOT NULL
