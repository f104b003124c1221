-- The customers if each column keeps its value until an image has its key again.
-- uses: changes
WITH since_last_delete AS (
    SELECT * FROM changes
    WHERE source_table = 'customers'
    QUALIFY place > coalesce(max(place) FILTER (op = 'd') OVER (PARTITION BY id), 0)
)
SELECT id,
    last(name ORDER BY place) FILTER (json_exists(image, 'name')) AS name,
    last(email ORDER BY place) FILTER (json_exists(image, 'email')) AS email,
    last(country ORDER BY place) FILTER (json_exists(image, 'country')) AS country,
    last(created_at ORDER BY place) FILTER (json_exists(image, 'created_at')) AS created_at,
    last(phone ORDER BY place) FILTER (json_exists(image, 'phone')) AS phone
FROM since_last_delete
GROUP BY id
