-- Old and new value of every column that a change altered in the drivers table.
-- uses: changes
WITH cells AS (
    SELECT id, place, ts_ms, kafka_partition, kafka_offset,
        unnest(['name', 'license_number', 'rating', 'city', 'active']) AS column_name,
        unnest([name, license_number, decoded_rating::VARCHAR, city, active::VARCHAR]) AS cell
    FROM changes
    WHERE source_table = 'drivers' AND op <> 'd'
)
SELECT n.id, n.ts_ms, n.kafka_partition, n.kafka_offset, n.column_name,
    o.cell AS old_value, n.cell AS new_value
FROM cells AS n
    JOIN cells AS o ON o.id = n.id AND o.column_name = n.column_name AND o.place = n.place - 1
WHERE o.cell IS DISTINCT FROM n.cell
