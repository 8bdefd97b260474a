-- What reports.queries.generation_trend returns.
-- uses: generation_minutes
WITH daily AS (
    SELECT day, plant_type, sum(generation_output_mw) AS output FROM generation_minutes GROUP BY ALL
)
SELECT d.day, plant_type, d.output::DOUBLE / 60 AS energy_mwh,
    (d.output - max(week.output) FILTER (week.day = d.day - 1))::DOUBLE / 60 AS change_mwh,
    avg(week.output) / 60 AS mean_7d_mwh,
    d.output::DOUBLE / nullif(sum(d.output) OVER (PARTITION BY d.day), 0) AS share
FROM daily d JOIN daily week USING (plant_type)
WHERE week.day BETWEEN d.day - 6 AND d.day
GROUP BY d.day, plant_type, d.output
