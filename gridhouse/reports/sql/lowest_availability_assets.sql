-- What reports.queries.lowest_availability_assets returns.
-- uses: fact_asset_status
SELECT asset_type,
    row_number() OVER (
        PARTITION BY asset_type
        ORDER BY (sum(availability_pct) * 100)::BIGINT / count(*), count(*) DESC, asset_code
    )::INT AS position,
    asset_code, avg(availability_pct) AS mean_availability_pct, count(*) AS days,
    count(*) FILTER (in_operation_flag = 'N') AS days_out
FROM fact_asset_status WHERE availability_pct IS NOT NULL
GROUP BY asset_type, asset_code
QUALIFY position <= 10
