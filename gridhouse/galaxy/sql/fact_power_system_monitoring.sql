-- What galaxy.queries.fact_power_system_monitoring returns.
-- uses: telemetry_minutes
SELECT sk_date, sk_time_of_day, asset_type, asset_code, version_start, state_code,
    frequency_hz, voltage_kv, reliability_index, system_load_mw
FROM telemetry_minutes
