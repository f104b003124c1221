-- The mirror of drivers as it is at the offset marks.
-- uses: live_changes_at_marks
SELECT id, name, license_number, rating, city, active, created_at
FROM live_changes_at_marks
WHERE source_table = 'drivers'
