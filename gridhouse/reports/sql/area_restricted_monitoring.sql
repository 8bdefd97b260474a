-- What reports.queries.area_restricted_monitoring returns.
-- uses: fact_power_system_monitoring
SELECT sk_date, sk_time_of_day, asset_type, asset_code, state_code, control_area,
    frequency_hz, voltage_kv, reliability_index, system_load_mw
FROM fact_power_system_monitoring JOIN vault_state_load USING (state_code)
WHERE control_area IN ('Coast', 'Delta')
