-- What reports.queries.grid_stability_daily returns.
-- uses: telemetry_minutes
SELECT day, count(*) AS readings,
    avg(frequency_hz) FILTER (frequency_hz BETWEEN 45 AND 65) AS mean_frequency_hz,
    stddev_samp(frequency_hz) FILTER (frequency_hz BETWEEN 45 AND 65) AS stddev_frequency_hz,
    avg(reliability_index) FILTER (reliability_index BETWEEN 0 AND 1) AS mean_reliability,
    avg(100 * abs(voltage_kv - rating) / rating) FILTER (voltage_kv > 0 AND rating > 0)
        AS mean_voltage_deviation_pct
FROM telemetry_minutes GROUP BY day
