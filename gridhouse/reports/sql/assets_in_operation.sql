-- What reports.queries.assets_in_operation returns.
-- uses: status_days
SELECT snapshot_date AS day, asset_type, count(*) AS assets,
    count(*) FILTER (in_operation_flag) AS in_operation,
    100 * in_operation / assets AS in_operation_pct,
    (sum(if(in_operation_flag, rating, 0)) FILTER (asset_type = 'plant'))::DECIMAL(20, 2)
        AS operating_capacity_mw
FROM status_days GROUP BY 1, 2
