-- Every version that a customer had, and the time it held.
-- uses: changes
WITH turns AS (
    SELECT *, CASE WHEN op <> 'd' THEN [name, email, country, phone] END AS state
    FROM changes
    WHERE source_table = 'customers' AND ts_ms IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY place)
)
SELECT id, count(state) OVER life AS version_no, name, email, country, phone,
    epoch_ms(ts_ms) AS valid_from,
    epoch_ms(lead(ts_ms) OVER life) AS valid_to,
    lead(if(op = 'd', 'delete', 'update')) OVER life AS ended_by,
    ended_by IS NULL AS is_current
FROM turns
WINDOW life AS (PARTITION BY id ORDER BY place)
QUALIFY op <> 'd'
