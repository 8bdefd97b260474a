-- What streaming.queries.stream_work_order_history returns.
WITH RECURSIVE changes AS (
    SELECT DISTINCT order_number, extracted_at, last_updated::DATE AS start_date,
        struct_pack(
            maintenance_type_id, scheduled_date, planned_duration_hours, actual_duration_hours,
            cost, overdue_flag, asset_availability_pct
        ) AS details
    FROM work_order
),
accepted AS (
    SELECT * FROM changes QUALIFY extracted_at = min(extracted_at) OVER (PARTITION BY order_number)
    UNION ALL
    SELECT c.* FROM accepted a JOIN changes c USING (order_number)
    WHERE c.extracted_at > a.extracted_at AND c.start_date >= a.start_date
        AND c.details IS DISTINCT FROM a.details
    QUALIFY c.extracted_at = min(c.extracted_at) OVER (PARTITION BY c.order_number)
)
SELECT order_number, start_date,
    lead(start_date) OVER (PARTITION BY order_number ORDER BY start_date) AS end_date,
    unnest(arg_max(details, extracted_at))
FROM accepted GROUP BY order_number, start_date
