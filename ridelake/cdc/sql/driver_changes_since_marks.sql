-- The net changes from the mirror of drivers at the marks to the current one.
-- uses: mirrored_drivers_at_marks, mirrored_drivers
SELECT id,
    CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    o.name AS old_name, o.license_number AS old_license_number, o.rating AS old_rating,
    o.city AS old_city, o.active AS old_active, o.created_at AS old_created_at,
    n.name AS new_name, n.license_number AS new_license_number, n.rating AS new_rating,
    n.city AS new_city, n.active AS new_active, n.created_at AS new_created_at
FROM mirrored_drivers_at_marks AS o FULL JOIN mirrored_drivers AS n USING (id)
WHERE (o.id, o.name, o.license_number, o.rating, o.city, o.active, o.created_at)
    IS DISTINCT FROM (n.id, n.name, n.license_number, n.rating, n.city, n.active, n.created_at)
