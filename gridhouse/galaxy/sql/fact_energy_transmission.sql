-- What galaxy.queries.fact_energy_transmission returns.
-- uses: telemetry_minutes
SELECT sk_date, sk_time_of_day, asset_code AS line_code, version_start, state_code, power_flow_mw,
    NULL::DECIMAL(7, 4) AS line_loading_pct, losses_mw
FROM telemetry_minutes WHERE asset_type = 'transmission_line'
