-- The mirror of drivers.
-- uses: live_changes
SELECT id, name, license_number, rating, city, active, created_at
FROM live_changes
WHERE source_table = 'drivers'
