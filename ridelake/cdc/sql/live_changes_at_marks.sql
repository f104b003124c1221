-- The last change of every id that is live at the offset marks.
-- uses: changes
SELECT * FROM changes
WHERE is_old
QUALIFY place = max(place) OVER (PARTITION BY source_table, id) AND op <> 'd'
