-- The rows in every table after one run over the whole logs.
-- uses: change_bronze, mirrored_customers, mirrored_drivers, trip_bronze, trip_silver, trip_gold
SELECT 'bronze_customers' AS table_name, count(*) AS row_count
FROM change_bronze WHERE source_table = 'customers'
UNION ALL SELECT 'bronze_drivers', count(*) FROM change_bronze WHERE source_table = 'drivers'
UNION ALL SELECT 'bronze_trips', count(*) FROM trip_bronze
UNION ALL SELECT 'silver_customers', count(*) FROM mirrored_customers
UNION ALL SELECT 'silver_drivers', count(*) FROM mirrored_drivers
UNION ALL SELECT 'silver_trips', count(*) FROM trip_silver
UNION ALL SELECT 'gold_trips', count(*) FROM trip_gold
UNION ALL SELECT unnest(['health', 'alerts']), count(*) + 1 FROM health_log
