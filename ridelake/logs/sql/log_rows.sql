-- Every row of the three logs, with its time in UTC.
SELECT * REPLACE (timezone('UTC', kafka_timestamp) AS kafka_timestamp)
FROM (
    SELECT 'customer_log' AS log_name, * FROM customer_log
    UNION ALL BY NAME SELECT 'driver_log' AS log_name, * FROM driver_log
    UNION ALL BY NAME SELECT 'trip_log' AS log_name, * FROM trip_log
)
