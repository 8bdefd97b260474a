-- What vault.queries.vault_occurrence_load returns.
-- uses: satellite_versions
SELECT ticket_number, start_date, end_date, hash_key, sha256(type_code) AS type_hash_key, hash_diff,
    start_datetime, end_datetime, resolved_flag, affected_load_mw, customers_affected,
    (epoch_us(end_datetime) - epoch_us(start_datetime)) / 6e7 AS duration_minutes
FROM satellite_versions v
JOIN loadable_occurrences o ON o.ticket_number = v.business_key AND o.extracted_at = v.extracted_at
WHERE table_name = 'grid_occurrence'
