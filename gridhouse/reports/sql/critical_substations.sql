-- What reports.queries.critical_substations returns.
-- uses: typed_occurrences, fact_maintenance, fact_asset_status
WITH mentions AS (
    SELECT 'substation' AS asset_type, substation_code AS asset_code FROM substation_versions
    UNION ALL BY NAME SELECT * FROM typed_occurrences
    UNION ALL BY NAME SELECT * FROM fact_maintenance
    UNION ALL BY NAME SELECT * FROM fact_asset_status
)
SELECT asset_code AS substation_code, count(ticket_number) AS occurrences,
    count(*) FILTER (type_level = 'Critical') AS critical_occurrences,
    ifnull(sum(customers_affected), 0)::BIGINT AS customers_affected,
    count(order_number) AS work_orders, count(*) FILTER (overdue_flag = 'Y') AS overdue_orders,
    count(*) FILTER (in_operation_flag = 'N') AS days_out,
    avg(availability_pct) AS mean_availability_pct,
    rank() OVER (ORDER BY (critical_occurrences, occurrences, overdue_orders, days_out) DESC)
        AS criticality_rank
FROM mentions WHERE asset_type = 'substation' GROUP BY asset_code
