-- What turns the customer mirror into the source table.
-- uses: mirrored_customers
SELECT id,
    CASE WHEN m.id IS NULL THEN 'c' WHEN s.id IS NULL THEN 'd' ELSE 'u' END AS op,
    s.name, s.email, s.country, epoch_us(s.created_at)::VARCHAR AS created_at, s.phone
FROM mirrored_customers AS m FULL JOIN source_customers AS s USING (id)
WHERE (m.id, m.name, m.email, m.country, m.created_at, m.phone)
    IS DISTINCT FROM (s.id, s.name, s.email, s.country, epoch_us(s.created_at)::VARCHAR, s.phone)
