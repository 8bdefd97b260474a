-- What vault.queries.vault_point_in_time returns.
-- uses: satellite_versions
WITH asset_days AS (
    SELECT asset_type, asset_code,
        unnest((
            SELECT generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)
            FROM asset_status
        ))::DATE AS pit_date
    FROM (
        SELECT DISTINCT table_name AS asset_type, business_key AS asset_code
        FROM satellite_versions WHERE satellite = 'status'
    )
)
SELECT asset_type, asset_code, pit_date,
    max(start_date) FILTER (satellite = 'attributes' AND start_date <= pit_date)
        AS attributes_start,
    max(start_date) FILTER (satellite = 'status' AND start_date <= pit_date) AS status_start
FROM asset_days JOIN satellite_versions ON table_name = asset_type AND business_key = asset_code
GROUP BY ALL
