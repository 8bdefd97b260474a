-- What vault.queries.vault_substation_load returns.
-- uses: satellite_versions
WITH versions AS (
    SELECT * FROM satellite_versions v
    JOIN loadable_substations s
        ON s.substation_code = v.business_key AND s.extracted_at = v.extracted_at
    WHERE table_name = 'substation'
)
SELECT substation_code, satellite, start_date, end_date, hash_key, hash_diff,
    substation_name, voltage_level_kv, substation_type
FROM versions WHERE satellite = 'attributes'
UNION ALL BY NAME
SELECT substation_code, satellite, start_date, end_date, hash_key, hash_diff, status
FROM versions WHERE satellite = 'status'
