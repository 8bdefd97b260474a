-- What reports.queries.overdue_maintenance returns.
-- uses: typed_maintenance
WITH orders AS (
    SELECT *, actual_duration_hours IS NOT NULL AND planned_duration_hours > 0 AS comparable
    FROM typed_maintenance QUALIFY row_number() OVER (PARTITION BY order_number) = 1
)
SELECT sk_date // 100 AS year_month, category, type_level AS priority_level, count(*) AS orders,
    count(*) FILTER (overdue_flag = 'Y') AS overdue_orders,
    overdue_orders / count(*) AS overdue_share,
    ifnull(sum(cost), 0)::DECIMAL(22, 2) AS total_cost,
    ifnull(sum(cost) FILTER (overdue_flag = 'Y'), 0)::DECIMAL(22, 2) AS overdue_cost,
    sum(actual_duration_hours) FILTER (comparable) / sum(planned_duration_hours) FILTER (comparable)
        AS hours_ratio
FROM orders GROUP BY 1, 2, 3
