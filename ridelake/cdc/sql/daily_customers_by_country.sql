-- Each country's live customers at the end of every day, from each id's state on every day.
-- uses: changes
WITH dated AS (
    SELECT id, place, epoch_ms(ts_ms)::DATE AS changed_on,
        {'live': op <> 'd', 'country': country} AS state
    FROM changes
    WHERE source_table = 'customers' AND ts_ms IS NOT NULL
), states AS (
    SELECT state_date,
        max_by(state, place) FILTER (changed_on < state_date) AS at_start,
        max_by(state, place) AS at_end
    FROM (SELECT DISTINCT changed_on AS state_date FROM dated)
        JOIN dated ON changed_on <= state_date
    GROUP BY state_date, id
)
SELECT state_date, at_end.country AS country,
    count(*) AS live_customers,
    count(*) FILTER (at_start IS DISTINCT FROM at_end) AS arrivals
FROM states
WHERE at_end.live
GROUP BY ALL
