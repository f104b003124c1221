-- The customer ids connected by shared emails or phones, by flooding each id to all it reaches.
-- uses: changes
WITH RECURSIVE contacts AS (
    SELECT DISTINCT id,
        unnest(['email', 'phone']) AS kind,
        unnest([
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            regexp_replace(phone, '[^0-9]', '', 'g')
        ]) AS contact
    FROM changes
    WHERE source_table = 'customers' AND op <> 'd'
), stars AS (
    SELECT id, min(id) OVER (PARTITION BY kind, contact) AS other FROM contacts WHERE contact <> ''
), links AS (
    SELECT id, other FROM stars UNION SELECT other, id FROM stars
), reached AS (
    SELECT id, id AS origin FROM contacts
    UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id
