-- Every row of a first load of the 15 galaxy tables: what identifies it, and its date key.
-- uses: dim_date, list_entries, plant_versions, substation_versions, line_versions
-- uses: fact_energy_generation, fact_energy_transmission, fact_power_system_monitoring
-- uses: fact_grid_occurrence, fact_maintenance, fact_asset_status
SELECT 'dim_date' AS table_name, sk_date::TEXT AS row_id, sk_date FROM dim_date
UNION ALL SELECT 'dim_time_of_day', range::TEXT, NULL FROM range(24 * 60)
UNION ALL SELECT 'dim_junk_flags', range::TEXT, NULL FROM range(3 * 3 * 3)
UNION ALL SELECT dimension, code, NULL FROM list_entries
UNION ALL SELECT 'dim_power_plant', plant_code || start_date, NULL FROM plant_versions
UNION ALL SELECT 'dim_substation', substation_code || start_date, NULL FROM substation_versions
UNION ALL SELECT 'dim_transmission_line', line_code || start_date, NULL FROM line_versions
UNION ALL
SELECT 'fact_energy_generation',
    concat_ws('|', sk_date, sk_time_of_day, plant_code, version_start), sk_date
FROM fact_energy_generation
UNION ALL
SELECT 'fact_energy_transmission',
    concat_ws('|', sk_date, sk_time_of_day, line_code, version_start), sk_date
FROM fact_energy_transmission
UNION ALL
SELECT 'fact_power_system_monitoring',
    concat_ws('|', sk_date, sk_time_of_day, asset_type, asset_code, version_start), sk_date
FROM fact_power_system_monitoring
UNION ALL
SELECT 'fact_grid_occurrence',
    concat_ws('|', ticket_number, asset_type, asset_code, version_start), sk_date
FROM fact_grid_occurrence
UNION ALL
SELECT 'fact_maintenance',
    concat_ws('|', order_number, asset_type, asset_code, version_start), sk_date
FROM fact_maintenance
UNION ALL
SELECT 'fact_asset_status', concat_ws('|', sk_date, asset_type, asset_code, version_start), sk_date
FROM fact_asset_status
