-- What reports.queries.frequency_compliance returns.
-- uses: telemetry_minutes
SELECT day,
    ['Day Shift', 'Evening', 'Night'][(hour(minute) + 18) % 24 // 8 + 1] AS shift,
    count(*) FILTER (frequency_hz NOT BETWEEN 45 AND 65) AS invalid_readings,
    count(*) FILTER (frequency_hz >= 45 AND frequency_hz < 59.90) AS below_readings,
    count(*) FILTER (frequency_hz BETWEEN 59.90 AND 60.10) AS within_readings,
    count(*) FILTER (frequency_hz > 60.10 AND frequency_hz <= 65) AS above_readings,
    100 * within_readings / nullif(below_readings + within_readings + above_readings, 0)
        AS within_pct
FROM telemetry_minutes WHERE frequency_hz IS NOT NULL GROUP BY 1, 2
