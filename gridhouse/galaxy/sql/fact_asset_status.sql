-- What galaxy.queries.fact_asset_status returns.
-- uses: status_days
SELECT strftime(snapshot_date, '%Y%m%d')::INT AS sk_date, asset_type, asset_code, version_start,
    state_code, if(in_operation_flag, 'Y', 'N') AS in_operation_flag, availability_pct,
    (date_diff('day', commissioning_date, snapshot_date) / 365.2425)::DECIMAL(6, 2)
        AS asset_age_years
FROM status_days
