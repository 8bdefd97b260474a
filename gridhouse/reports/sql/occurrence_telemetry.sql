-- What reports.queries.occurrence_telemetry returns.
-- uses: typed_occurrences, telemetry_minutes
SELECT ticket_number, o.asset_type, o.asset_code, count(minute) AS readings,
    min(frequency_hz) AS min_frequency_hz, max(frequency_hz) AS max_frequency_hz,
    min(voltage_kv) AS min_voltage_kv
FROM (SELECT *, day + to_minutes(sk_time_of_day) AS began FROM typed_occurrences) o
LEFT JOIN telemetry_minutes t
    ON t.asset_type = o.asset_type AND t.asset_code = o.asset_code
    AND minute BETWEEN began AND began + to_minutes(floor(duration_minutes)::BIGINT)
WHERE o.asset_type <> 'plant' AND duration_minutes >= 0
GROUP BY ALL
