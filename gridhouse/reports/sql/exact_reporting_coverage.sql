-- The true numbers that reports.queries.approx_reporting_coverage estimates.
SELECT grain, period, count(*) AS delivered_rows, count(DISTINCT (asset_type, asset_id)) AS points,
    count(DISTINCT (asset_type, asset_id, date_trunc('minute', reading_timestamp))) AS point_minutes
FROM (
    SELECT *, reading_timestamp::DATE AS day, unnest(['day', 'month', 'all']) AS grain,
        unnest([strftime(day, '%Y-%m-%d'), strftime(day, '%Y-%m'), 'ALL']) AS period
    FROM measurement
)
GROUP BY ALL
