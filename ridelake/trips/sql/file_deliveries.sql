-- The file's trips against the log's, per vendor and day.
-- uses: typed_trips, typed_file_trips
WITH trips AS (
    SELECT vendor_id, pickup_datetime,
        count(kafka_offset) AS records, bool_or(kafka_offset IS NULL) AS filed
    FROM (SELECT * FROM typed_trips UNION ALL BY NAME SELECT * FROM typed_file_trips)
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id
)
SELECT vendor_id, pickup_datetime::DATE AS pickup_date,
    count(*) FILTER (filed) AS file_trips,
    count(*) FILTER (filed AND records > 0) AS delivered,
    count(*) FILTER (records = 0) AS missing,
    count(*) FILTER (NOT filed) AS log_only,
    count(*) FILTER (filed AND records > 1) AS sent_again
FROM trips
GROUP BY ALL
