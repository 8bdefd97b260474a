-- The generation fact with its labels.
-- uses: current_generation_readings, known_assets, asset_versions
WITH placed AS (
    SELECT *, reading_timestamp::DATE AS day, date_trunc('minute', reading_timestamp) AS minute,
        (generation_output_mw * 100)::HUGEINT * 1000000 AS dividend,
        nullif((rating * 100)::HUGEINT, 0) AS divisor,
        sign(dividend * divisor) * ((2 * abs(dividend) + abs(divisor)) // (2 * abs(divisor)))
            AS ten_thousandths
    FROM current_generation_readings
    JOIN known_assets ON asset_type = 'plant' AND asset_id = plant_id
    JOIN asset_versions USING (asset_type, asset_code)
    WHERE day >= valid_from AND day < valid_until
    QUALIFY reading_timestamp = max(reading_timestamp) OVER (PARTITION BY plant_id, minute)
)
SELECT *, asset_code AS plant_code,
    try_cast(ten_thousandths::DECIMAL(30, 0) * 0.0001 AS DECIMAL(7, 4)) AS capacity_factor_pct
FROM placed
