-- What reports.queries.top_flow_lines returns.
-- uses: telemetry_minutes
WITH flows AS (
    SELECT asset_code AS line_code, max(power_flow_mw) AS peak_flow_mw,
        first(minute ORDER BY power_flow_mw DESC, minute) AS peak_minute,
        avg(power_flow_mw) AS mean_flow_mw, count(*) AS minutes
    FROM telemetry_minutes
    WHERE asset_type = 'transmission_line' AND power_flow_mw IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY peak_flow_mw DESC, line_code)::INT AS position, line_code,
    origin_substation_name, destination_substation_name, flows.* EXCLUDE (line_code)
FROM flows JOIN line_versions USING (line_code)
WHERE end_date IS NULL
QUALIFY position <= 20
