-- The customer mirror.
-- uses: live_changes
SELECT id, name, email, country, created_at, phone
FROM live_changes
WHERE source_table = 'customers'
