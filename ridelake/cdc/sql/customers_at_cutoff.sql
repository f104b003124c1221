-- The customer mirror from the records sent up to the default cutoff.
-- uses: changes
SELECT id, name, email, country, created_at, phone, ts_ms
FROM changes
WHERE source_table = 'customers' AND kafka_timestamp <= TIMESTAMP '2025-03-17'
QUALIFY place = max(place) OVER (PARTITION BY id) AND op <> 'd'
