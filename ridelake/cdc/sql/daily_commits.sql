-- What one merge per day does to each mirror, from each id's state before and after every day.
-- uses: changes
WITH days AS (
    SELECT DISTINCT source_table, kafka_timestamp::DATE AS batch_date FROM changes
), states AS (
    SELECT source_table, batch_date,
        coalesce(max_by(op, place) FILTER (kafka_timestamp < batch_date), 'd') <> 'd' AS was_live,
        max_by(op, place) <> 'd' AS is_live,
        max_by(kafka_timestamp, place) >= batch_date AS replaced
    FROM days JOIN changes USING (source_table)
    WHERE kafka_timestamp::DATE <= batch_date
    GROUP BY source_table, batch_date, id
)
SELECT source_table, batch_date,
    count(*) FILTER (is_live AND NOT was_live) AS inserted,
    count(*) FILTER (is_live AND was_live AND replaced) AS updated,
    count(*) FILTER (was_live AND NOT is_live) AS deleted,
    count(*) FILTER (is_live) AS live_rows,
    CASE
        WHEN updated + deleted > 0 THEN 'overwrite' WHEN inserted > 0 THEN 'append' ELSE 'none'
    END AS operation
FROM states
GROUP BY source_table, batch_date
