-- What reports.queries.asset_change_log returns.
-- uses: plant_versions, substation_versions, line_versions
WITH tracked (asset_type, asset_code, start_date, end_date, attribute, value) AS (
    SELECT 'plant', plant_code, start_date, end_date,
        unnest(['installed_capacity_mw', 'operator_name', 'status']),
        unnest([installed_capacity_mw::TEXT, operator_name, status])
    FROM plant_versions
    UNION ALL
    SELECT 'substation', substation_code, start_date, end_date,
        unnest(['voltage_level_kv', 'status']), unnest([voltage_level_kv::TEXT, status])
    FROM substation_versions
    UNION ALL
    SELECT 'transmission_line', line_code, start_date, end_date,
        unnest(['voltage_level_kv', 'status']), unnest([voltage_level_kv::TEXT, status])
    FROM line_versions
)
SELECT asset_type, asset_code, later.start_date AS changed_on,
    (later.start_date - earlier.start_date)::INT AS days_since_previous,
    attribute, earlier.value AS old_value, later.value AS new_value
FROM tracked earlier JOIN tracked later USING (asset_type, asset_code, attribute)
WHERE later.start_date = earlier.end_date AND later.value IS DISTINCT FROM earlier.value
