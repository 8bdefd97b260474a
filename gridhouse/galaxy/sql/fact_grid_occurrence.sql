-- What galaxy.queries.fact_grid_occurrence returns.
-- uses: vault_occurrence_load, event_links, asset_versions
WITH tickets AS (
    SELECT *, epoch_us(end_datetime) - epoch_us(start_datetime) AS microseconds,
        sign(microseconds) * ((abs(microseconds) + 300000) // 600000) AS hundredths
    FROM vault_occurrence_load
    QUALIFY start_date = max(start_date) OVER (PARTITION BY ticket_number)
)
SELECT ticket_number, asset_type, asset_code, version_start,
    strftime(start_datetime, '%Y%m%d')::INT AS sk_date,
    (hour(start_datetime) * 60 + minute(start_datetime))::INT AS sk_time_of_day,
    state_code, type_code, if(resolved_flag, 'Y', 'N') AS resolved_flag,
    try_cast(hundredths * 0.01 AS DECIMAL(10, 2)) AS duration_minutes,
    affected_load_mw, customers_affected
FROM tickets
JOIN (SELECT DISTINCT type_code FROM type_catalog) ON sha256(type_code) = type_hash_key
JOIN event_links ON event_type = 'occurrence' AND event_code = ticket_number
JOIN asset_versions USING (asset_type, asset_code)
WHERE start_datetime::DATE >= valid_from AND start_datetime::DATE < valid_until
