-- What reports.queries.failures_after_maintenance returns.
-- uses: typed_occurrences, typed_maintenance
SELECT ticket_number, f.asset_type, f.asset_code, f.day AS failure_date, order_number,
    m.category AS maintenance_category, (f.day - m.day)::INT AS days_since
FROM typed_occurrences f
LEFT JOIN (SELECT * FROM typed_maintenance WHERE actual_duration_hours IS NOT NULL) m
    ON m.asset_type = f.asset_type AND m.asset_code = f.asset_code AND m.day < f.day
WHERE f.category = 'Equipment Failure'
QUALIFY row_number() OVER (
    PARTITION BY ticket_number, f.asset_type, f.asset_code ORDER BY m.day DESC, order_number DESC
) = 1
