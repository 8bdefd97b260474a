-- What reports.queries.generation_interpolation returns.
-- uses: generation_minutes
WITH pairs AS (
    SELECT plant_code, minute, generation_output_mw AS output,
        lead(generation_output_mw) OVER in_time AS next_output,
        date_diff('minute', minute, lead(minute) OVER in_time) AS distance
    FROM generation_minutes
    WINDOW in_time AS (PARTITION BY plant_code ORDER BY minute)
)
SELECT plant_code, minute AS minute_start, output::DOUBLE AS output_mw, false AS interpolated
FROM pairs
UNION ALL
SELECT plant_code, minute + to_minutes(step),
    (output * (distance - step) + next_output * step)::DOUBLE / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM pairs WHERE distance <= 6)
