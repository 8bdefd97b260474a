-- What quality.queries.check_minute_collisions returns.
-- uses: meter_readings
SELECT feed, asset_type, asset_id, date_trunc('minute', reading_timestamp) AS minute_start,
    count(*) AS readings, min(reading_timestamp) AS first_timestamp,
    max(reading_timestamp) AS kept_timestamp
FROM meter_readings GROUP BY ALL HAVING readings > 1
