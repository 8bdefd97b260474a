-- What streaming.queries.stream_frequency_excursions returns.
WITH alerts AS (
    SELECT asset_type, asset_id, reading_timestamp AS moment,
        min(frequency_hz) AS lowest, max(frequency_hz) AS highest,
        moment > lag(moment) OVER (PARTITION BY asset_type, asset_id ORDER BY moment)
            + INTERVAL 5 MINUTE AS after_pause
    FROM measurement
    WHERE frequency_hz BETWEEN 45 AND 65 AND frequency_hz NOT BETWEEN 59.90 AND 60.10
    GROUP BY asset_type, asset_id, reading_timestamp
)
SELECT asset_type, asset_id, min(moment) AS first_timestamp, max(moment) AS last_timestamp,
    count(*) AS readings, min(lowest) AS min_frequency_hz, max(highest) AS max_frequency_hz
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY asset_type, asset_id ORDER BY moment
    ) AS episode
    FROM alerts
)
GROUP BY asset_type, asset_id, episode
