-- What galaxy.queries.fact_maintenance returns.
-- uses: vault_work_order_load, event_links, asset_versions
WITH orders AS (
    SELECT * FROM vault_work_order_load
    QUALIFY start_date = max(start_date) OVER (PARTITION BY order_number)
)
SELECT order_number, asset_type, asset_code, version_start,
    strftime(scheduled_date, '%Y%m%d')::INT AS sk_date, state_code, type_code,
    if(overdue_flag, 'Y', 'N') AS overdue_flag,
    planned_duration_hours, actual_duration_hours, cost, asset_availability_pct
FROM orders
JOIN (SELECT DISTINCT type_code FROM type_catalog) ON sha256(type_code) = type_hash_key
JOIN event_links ON event_type = 'work_order' AND event_code = order_number
JOIN asset_versions USING (asset_type, asset_code)
WHERE scheduled_date >= valid_from AND scheduled_date < valid_until
