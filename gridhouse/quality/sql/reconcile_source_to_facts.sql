-- What quality.queries.reconcile_source_to_facts returns.
-- uses: known_assets, version_periods
WITH deliveries (feed, asset_type, asset_id, moment, extracted_at) AS (
    SELECT 'generation_reading', 'plant', plant_id, reading_timestamp, extracted_at
    FROM generation_reading
    UNION ALL
    SELECT 'measurement', asset_type, asset_id, reading_timestamp, extracted_at FROM measurement
    UNION ALL
    SELECT 'asset_status', asset_type, asset_id, snapshot_date, extracted_at FROM asset_status
),
fates AS (
    SELECT feed, moment::DATE AS day,
        CASE
            WHEN row_number() OVER (
                PARTITION BY feed, asset_type, asset_id, moment, extracted_at
            ) > 1 THEN 'repeated'
            WHEN extracted_at < max(extracted_at) OVER (
                PARTITION BY feed, asset_type, asset_id, moment
            ) THEN 'superseded'
            WHEN asset_code IS NULL OR (feed = 'measurement' AND asset_type = 'plant')
                THEN 'unresolved'
            WHEN first_start IS NULL OR moment < first_start THEN 'no_version'
            WHEN moment < max(moment) OVER (
                PARTITION BY feed, asset_type, asset_id, date_trunc('minute', moment)
            ) THEN 'same_minute'
            ELSE 'loaded'
        END AS fate
    FROM deliveries
    LEFT JOIN known_assets USING (asset_type, asset_id)
    LEFT JOIN (
        SELECT asset_type, asset_code, min(start_date) AS first_start
        FROM version_periods GROUP BY ALL
    ) USING (asset_type, asset_code)
)
SELECT feed, day, count(*) AS delivered,
    count(*) FILTER (fate = 'repeated') AS repeated,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'unresolved') AS unresolved,
    count(*) FILTER (fate = 'no_version') AS no_version,
    count(*) FILTER (fate = 'same_minute') AS same_minute,
    count(*) FILTER (fate = 'loaded') AS loaded
FROM fates GROUP BY ALL
