-- What quality.queries.check_available_capacity returns.
-- uses: current_generation_readings
WITH rated AS (
    SELECT plant_id, reading_timestamp, available_capacity_mw,
        coalesce(
            arg_max(installed_capacity, (last_updated, p.extracted_at))
                FILTER (last_updated <= reading_timestamp),
            arg_min(installed_capacity, p.extracted_at)
        ) AS installed_capacity
    FROM current_generation_readings LEFT JOIN plant p USING (plant_id)
    GROUP BY ALL
)
SELECT plant_id, reading_timestamp,
    if(installed_capacity IS NULL, 'no_plant', 'over_capacity') AS reason,
    available_capacity_mw, installed_capacity,
    available_capacity_mw - installed_capacity AS excess_mw
FROM rated WHERE installed_capacity IS NULL OR excess_mw > 0
