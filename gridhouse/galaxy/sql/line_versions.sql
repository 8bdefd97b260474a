-- The line dimension without its surrogate keys.
-- uses: substation_versions, line_ends
SELECT a.line_code, v.start_date, v.end_date, a.hash_key, voltage_level_kv, length_km, circuit_type,
    (
        SELECT arg_max(substation_name, s.start_date) FROM substation_versions s
        WHERE substation_code = origin_code AND s.start_date <= last_boundary
    ) AS origin_substation_name,
    (
        SELECT arg_max(substation_name, s.start_date) FROM substation_versions s
        WHERE substation_code = destination_code AND s.start_date <= last_boundary
    ) AS destination_substation_name,
    COLUMNS('itude$'), v.status
FROM version_periods v
JOIN line_ends e ON e.line_code = asset_code
JOIN vault_line_load a ON a.line_code = asset_code AND a.start_date = attributes_start
WHERE asset_type = 'transmission_line' AND satellite = 'attributes'
