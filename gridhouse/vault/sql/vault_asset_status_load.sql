-- What vault.queries.vault_asset_status_load returns.
-- uses: known_assets
WITH changes AS (
    SELECT *, [availability_pct, in_operation_flag::INT] AS measures
    FROM asset_status
    QUALIFY measures IS DISTINCT FROM
        lag(measures) OVER (PARTITION BY asset_type, asset_id, snapshot_date ORDER BY extracted_at)
)
SELECT asset_type, sha256(asset_code) AS hash_key, snapshot_date, availability_pct,
    in_operation_flag, greatest(extracted_at, since) AS load_date
FROM changes JOIN known_assets USING (asset_type, asset_id)
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY asset_type, asset_id, snapshot_date)
