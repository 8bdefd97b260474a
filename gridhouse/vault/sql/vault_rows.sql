-- Every row of the 34 vault tables: what identifies it, what it holds and whether it is open.
-- uses: vault_hubs, vault_state_links, vault_line_role_links, event_links, satellite_versions
-- uses: vault_state_load, vault_type_lists_load
-- uses: vault_generation_load, vault_measurement_load, vault_asset_status_load
WITH names (asset_type, long_name, short_name) AS (
    VALUES ('plant', 'power_plant', 'power_plant'), ('substation', 'substation', 'substation'),
        ('transmission_line', 'transmission_line', 'line'),
        ('grid_occurrence', NULL, 'occurrence'), ('work_order', NULL, 'work_order')
)
SELECT hub AS table_name, hash_key AS row_id, '' AS content, NULL::BOOLEAN AS is_open
FROM vault_hubs
UNION ALL
SELECT 'link_' || long_name || '_state', link_hash_key, '', NULL
FROM vault_state_links JOIN names USING (asset_type)
UNION ALL
SELECT 'link_transmission_line_substation', link_hash_key, '', NULL FROM vault_line_role_links
UNION ALL
SELECT 'link_' || event_type || '_' || long_name, sha256(event_code) || asset_code, '', NULL
FROM event_links JOIN names USING (asset_type)
UNION ALL
SELECT 'sat_state_attributes', hash_key, hash_diff, NULL FROM vault_state_load
UNION ALL
SELECT 'sat_' || list_name || '_attributes', hash_key, hash_diff, NULL FROM vault_type_lists_load
UNION ALL
SELECT 'sat_' || short_name || '_' || satellite, hash_key || start_date, hash_diff, end_date IS NULL
FROM satellite_versions JOIN names ON asset_type = table_name
UNION ALL
SELECT 'sat_gen_reading', hash_key || reading_timestamp,
    [generation_output_mw, available_capacity_mw]::TEXT, NULL
FROM vault_generation_load
UNION ALL
SELECT 'sat_' || short_name || '_measurement', hash_key || reading_timestamp,
    [power_flow_mw, losses_mw, frequency_hz, voltage_kv, system_load_mw, reliability_index]::TEXT,
    NULL
FROM vault_measurement_load JOIN names USING (asset_type)
UNION ALL
SELECT 'sat_' || short_name || '_daily_snapshot', hash_key || snapshot_date,
    [availability_pct, in_operation_flag::INT]::TEXT, NULL
FROM vault_asset_status_load JOIN names USING (asset_type)
