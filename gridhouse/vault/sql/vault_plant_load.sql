-- What vault.queries.vault_plant_load returns.
-- uses: satellite_versions
WITH versions AS (
    SELECT * FROM satellite_versions v
    JOIN loadable_plants p ON p.plant_code = v.business_key AND p.extracted_at = v.extracted_at
    WHERE table_name = 'plant'
)
SELECT plant_code, satellite, start_date, end_date, hash_key, hash_diff, plant_name, plant_type,
    installed_capacity AS installed_capacity_mw, commissioning_date, operator_name
FROM versions WHERE satellite = 'attributes'
UNION ALL BY NAME
SELECT plant_code, satellite, start_date, end_date, hash_key, hash_diff, status
FROM versions WHERE satellite = 'status'
