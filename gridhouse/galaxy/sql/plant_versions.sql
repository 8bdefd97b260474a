-- The plant dimension without its surrogate keys.
-- uses: version_periods, vault_state_links, vault_state_load
SELECT plant_code, v.start_date, v.end_date, a.hash_key, plant_name, plant_type,
    installed_capacity_mw, commissioning_date, operator_name, v.status, state_code, state_name
FROM version_periods v
JOIN vault_state_links USING (asset_type, asset_code)
JOIN vault_state_load USING (state_code)
JOIN vault_plant_load a ON plant_code = asset_code AND a.start_date = attributes_start
WHERE asset_type = 'plant' AND is_latest AND satellite = 'attributes'
