-- The substation dimension without its surrogate keys.
-- uses: version_periods, vault_state_links, vault_state_load
SELECT substation_code, v.start_date, v.end_date, a.hash_key, substation_name, voltage_level_kv,
    substation_type, v.status, state_code, state_name
FROM version_periods v
JOIN vault_state_links USING (asset_type, asset_code)
JOIN vault_state_load USING (state_code)
JOIN vault_substation_load a ON substation_code = asset_code AND a.start_date = attributes_start
WHERE asset_type = 'substation' AND is_latest AND satellite = 'attributes'
