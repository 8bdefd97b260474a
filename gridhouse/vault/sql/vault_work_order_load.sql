-- What vault.queries.vault_work_order_load returns.
-- uses: satellite_versions
SELECT order_number, start_date, end_date, hash_key, sha256(type_code) AS type_hash_key, hash_diff,
    scheduled_date, planned_duration_hours, actual_duration_hours, cost, overdue_flag,
    asset_availability_pct
FROM satellite_versions v
JOIN loadable_work_orders w ON w.order_number = v.business_key AND w.extracted_at = v.extracted_at
WHERE table_name = 'work_order'
