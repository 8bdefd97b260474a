-- What reports.queries.area_load_profile returns.
-- uses: telemetry_minutes
WITH area_minutes AS (
    SELECT control_area, minute, sum(system_load_mw) AS load_mw
    FROM telemetry_minutes JOIN vault_state_load USING (state_code)
    WHERE system_load_mw IS NOT NULL AND control_area IS NOT NULL
    GROUP BY ALL
)
SELECT control_area, isodow(minute) IN (6, 7) AS is_weekend,
    CASE WHEN hour(minute) < 6 THEN 'Dawn' WHEN hour(minute) < 12 THEN 'Morning'
         WHEN hour(minute) < 18 THEN 'Afternoon' ELSE 'Night' END AS period_of_day,
    count(*) AS minutes, avg(load_mw) AS mean_load_mw, max(load_mw)::DECIMAL(20, 2) AS peak_load_mw,
    avg(load_mw) / nullif(max(load_mw), 0)::DOUBLE AS load_factor
FROM area_minutes GROUP BY ALL
