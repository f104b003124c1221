-- The live drivers with the source's own types.
-- uses: live_changes
SELECT id, name, license_number, decoded_rating AS rating, city, active,
    decoded_created_at AS created_at
FROM live_changes
WHERE source_table = 'drivers'
