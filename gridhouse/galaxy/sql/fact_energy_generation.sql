-- What galaxy.queries.fact_energy_generation returns.
-- uses: generation_minutes
SELECT strftime(day, '%Y%m%d')::INT AS sk_date,
    date_diff('minute', day, minute)::INT AS sk_time_of_day, plant_code, version_start, state_code,
    generation_output_mw, available_capacity_mw, capacity_factor_pct
FROM generation_minutes
