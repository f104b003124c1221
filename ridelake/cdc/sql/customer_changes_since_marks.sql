-- The net changes from the customer mirror at the marks to the current one.
-- uses: live_changes_at_marks, mirrored_customers
SELECT id,
    CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    o.name AS old_name, o.email AS old_email, o.country AS old_country,
    o.created_at AS old_created_at, o.phone AS old_phone,
    n.name AS new_name, n.email AS new_email, n.country AS new_country,
    n.created_at AS new_created_at, n.phone AS new_phone
FROM (SELECT * FROM live_changes_at_marks WHERE source_table = 'customers') AS o
    FULL JOIN mirrored_customers AS n USING (id)
WHERE (o.id, o.name, o.email, o.country, o.created_at, o.phone)
    IS DISTINCT FROM (n.id, n.name, n.email, n.country, n.created_at, n.phone)
