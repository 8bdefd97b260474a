-- What reports.queries.plant_generation_ranking returns.
-- uses: fact_energy_generation
WITH totals AS (
    SELECT plant_code, sum(generation_output_mw) AS output FROM fact_energy_generation GROUP BY ALL
),
ranked AS (
    SELECT *, 'highest' AS side, row_number() OVER (ORDER BY output DESC, plant_code) AS place
    FROM totals
    UNION ALL
    SELECT *, 'lowest', row_number() OVER (ORDER BY output, plant_code) FROM totals
)
SELECT side, place::INT AS position, plant_code, plant_name, plant_type,
    output::DOUBLE / 60 AS energy_mwh
FROM ranked JOIN plant_versions USING (plant_code)
WHERE place <= 10 AND end_date IS NULL
