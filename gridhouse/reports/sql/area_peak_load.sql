-- What reports.queries.area_peak_load returns.
-- uses: telemetry_minutes
SELECT control_area, day, sum(system_load_mw)::DECIMAL(20, 2) AS peak_load_mw,
    sk_time_of_day AS peak_time_of_day, count(*) AS substations_at_peak,
    sk_time_of_day // 60 IN (18, 19, 20) AS in_peak_period
FROM telemetry_minutes JOIN vault_state_load USING (state_code)
WHERE system_load_mw IS NOT NULL AND control_area IS NOT NULL
GROUP BY control_area, day, sk_time_of_day
QUALIFY row_number() OVER (
    PARTITION BY control_area, day ORDER BY peak_load_mw DESC, sk_time_of_day
) = 1
