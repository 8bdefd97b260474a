-- What reports.queries.plant_energy returns.
-- uses: fact_energy_generation
SELECT plant_code, sk_date // 100 AS year_month, count(*) AS minutes,
    sum(generation_output_mw)::DOUBLE / 60 AS energy_mwh,
    max(generation_output_mw) AS peak_output_mw,
    avg(capacity_factor_pct) AS mean_capacity_factor_pct
FROM fact_energy_generation GROUP BY ALL
