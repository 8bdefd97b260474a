-- What vault.queries.vault_line_load returns.
-- uses: satellite_versions
WITH versions AS (
    SELECT * FROM satellite_versions v
    JOIN loadable_lines l ON l.line_code = v.business_key AND l.extracted_at = v.extracted_at
    WHERE table_name = 'transmission_line'
)
SELECT line_code, satellite, start_date, end_date, hash_key, hash_diff,
    voltage_level_kv, length_km, circuit_type, COLUMNS('itude$')
FROM versions WHERE satellite = 'attributes'
UNION ALL BY NAME
SELECT line_code, satellite, start_date, end_date, hash_key, hash_diff, status
FROM versions WHERE satellite = 'status'
