-- The rows of both mirrors with the change that made each.
-- uses: live_changes
SELECT source_table, id, name, created_at, ts_ms, source_lsn FROM live_changes
