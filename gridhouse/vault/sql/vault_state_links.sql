-- What vault.queries.vault_state_links returns.
-- uses: loadable_plants, loadable_substations
SELECT asset_type, asset_code, state_code,
    sha256(sha256(asset_code) || sha256(state_code)) AS link_hash_key,
    min(extracted_at) AS load_date,
    load_date = max(load_date) OVER (PARTITION BY asset_type, asset_code) AS is_latest
FROM (
    SELECT 'plant' AS asset_type, plant_code AS asset_code, state_code, extracted_at
    FROM loadable_plants
    UNION ALL
    SELECT 'substation', substation_code, state_code, extracted_at FROM loadable_substations
)
GROUP BY asset_type, asset_code, state_code
