-- What reports.queries.event_backlog_daily returns.
-- uses: vault_occurrence_load, vault_work_order_load, vault_type_lists_load
WITH versions AS (
    SELECT *, min(start_date) OVER (PARTITION BY event_type, hash_key) AS first_day,
        max(start_date) OVER () + 1 AS horizon
    FROM (
        SELECT 'occurrence' AS event_type, 'occurrence_type' AS list_name, hash_key, type_hash_key,
            start_date, end_date, NOT resolved_flag AS is_pending, NULL AS overdue_flag
        FROM vault_occurrence_load
        UNION ALL
        SELECT 'work_order', 'maintenance_type', hash_key, type_hash_key, start_date, end_date,
            scheduled_date IS NOT NULL AND actual_duration_hours IS NULL, overdue_flag
        FROM vault_work_order_load
    )
), pending_days AS (
    SELECT *, unnest(range(start_date, ifnull(end_date, horizon), INTERVAL 1 DAY))::DATE AS day
    FROM versions WHERE is_pending
)
SELECT p.day, p.event_type, type_level, count(*) AS pending,
    count(*) FILTER (eve.day IS NULL) AS newly_pending, sum(p.overdue_flag::INT)::BIGINT AS overdue,
    avg(p.day - p.first_day) AS mean_age_days, max(p.day - p.first_day)::INT AS max_age_days
FROM pending_days p
JOIN vault_type_lists_load t ON t.list_name = p.list_name AND t.hash_key = p.type_hash_key
LEFT JOIN pending_days eve
    ON eve.event_type = p.event_type AND eve.hash_key = p.hash_key AND eve.day = p.day - 1
GROUP BY ALL
