-- The last change of every id that is live after the whole log.
-- uses: changes
SELECT * FROM changes
QUALIFY place = max(place) OVER (PARTITION BY source_table, id) AND op <> 'd'
