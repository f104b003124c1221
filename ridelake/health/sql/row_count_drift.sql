-- Mirror rows against source rows.
-- uses: mirrored_customers, mirrored_drivers
WITH counts (scope, silver_rows, source_rows) AS (
    SELECT 'customers', count(*), (SELECT count(*) FROM source_customers) FROM mirrored_customers
    UNION ALL
    SELECT 'drivers', count(*), (SELECT count(*) FROM source_drivers) FROM mirrored_drivers
)
SELECT *, silver_rows - source_rows AS delta, delta = 0 AS passed
FROM (
    SELECT * FROM counts
    UNION ALL SELECT 'total', sum(silver_rows)::BIGINT, sum(source_rows)::BIGINT FROM counts
)
