-- What reports.queries.generation_rollup returns.
-- uses: generation_minutes
SELECT state_code, grain, period, count(*) AS minutes, count(DISTINCT plant_code) AS plants,
    sum(generation_output_mw)::DOUBLE / 60 AS energy_mwh,
    sum(available_capacity_mw)::DOUBLE / 60 AS available_mwh,
    avg(capacity_factor_pct) AS mean_capacity_factor_pct
FROM (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
        unnest([day::TEXT, strftime(day, '%Y-%m'), strftime(day, '%Y'), 'ALL']) AS period
    FROM generation_minutes
)
GROUP BY ALL
