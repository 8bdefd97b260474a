-- What models.queries.load_forecast returns, without the forecast itself.
-- uses: current_measurements
SELECT asset_id AS substation_id, date_trunc('hour', reading_timestamp) AS hour_start,
    avg(system_load_mw) AS actual_mw,
    avg(actual_mw) FILTER (hour_start < '2026-01-21') OVER (PARTITION BY asset_id) AS baseline_mw
FROM current_measurements
WHERE asset_type = 'substation' AND system_load_mw >= 0
GROUP BY asset_id, hour_start
QUALIFY hour_start >= '2026-01-21' AND baseline_mw IS NOT NULL
