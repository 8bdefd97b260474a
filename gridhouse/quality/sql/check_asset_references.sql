-- What quality.queries.check_asset_references returns.
-- uses: known_assets
WITH mentions AS (
    SELECT 'measurement' AS table_name, asset_type, asset_id, reading_timestamp::TEXT AS record,
        extracted_at
    FROM measurement
    UNION ALL
    SELECT 'occurrence_asset', asset_type, asset_id, occurrence_id::TEXT, extracted_at
    FROM occurrence_asset
    UNION ALL
    SELECT 'work_order_asset', asset_type, asset_id, work_order_id::TEXT, extracted_at
    FROM work_order_asset
    UNION ALL
    SELECT 'asset_status', asset_type, asset_id, snapshot_date::TEXT, extracted_at FROM asset_status
)
SELECT table_name, asset_type, asset_id,
    CASE WHEN asset_type NOT IN ('plant', 'substation', 'transmission_line')
            OR (table_name = 'measurement' AND asset_type = 'plant') THEN 'unknown_type'
         WHEN asset_code IS NULL THEN 'unknown_id' END AS reason,
    count(DISTINCT record) AS records, min(extracted_at) AS first_extracted_at
FROM mentions LEFT JOIN known_assets USING (asset_type, asset_id)
WHERE reason IS NOT NULL
GROUP BY ALL
