-- What vault.queries.vault_generation_load returns.
-- uses: known_assets
WITH changes AS (
    SELECT *, [generation_output_mw, available_capacity_mw] AS measures
    FROM generation_reading
    QUALIFY measures IS DISTINCT FROM
        lag(measures) OVER (PARTITION BY plant_id, reading_timestamp ORDER BY extracted_at)
)
SELECT sha256(asset_code) AS hash_key, reading_timestamp, generation_output_mw,
    available_capacity_mw, greatest(extracted_at, since) AS load_date
FROM changes JOIN known_assets ON asset_type = 'plant' AND asset_id = plant_id
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY plant_id, reading_timestamp)
