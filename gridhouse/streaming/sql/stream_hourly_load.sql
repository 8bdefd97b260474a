-- What streaming.queries.stream_hourly_load returns.
-- uses: current_measurements
SELECT asset_id AS substation_id, date_trunc('hour', reading_timestamp) AS hour_start,
    count(*) AS readings, avg(system_load_mw) AS mean_load_mw, max(system_load_mw) AS peak_load_mw
FROM current_measurements WHERE asset_type = 'substation' AND system_load_mw >= 0 GROUP BY ALL
