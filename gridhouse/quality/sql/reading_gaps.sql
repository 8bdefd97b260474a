-- What quality.queries.reading_gaps returns.
-- uses: meter_readings
SELECT feed, asset_type, asset_id,
    date_trunc('minute', reading_timestamp) + INTERVAL 1 MINUTE AS gap_start,
    lead(date_trunc('minute', reading_timestamp)) OVER (
        PARTITION BY feed, asset_type, asset_id ORDER BY reading_timestamp
    ) AS gap_end,
    date_diff('minute', gap_start, gap_end) AS missing_minutes
FROM meter_readings QUALIFY missing_minutes > 0
