-- What vault.queries.vault_measurement_load returns.
-- uses: known_assets
WITH kept AS (
    SELECT * EXCLUDE (system_load_mw, reliability_index)
    FROM measurement WHERE asset_type = 'transmission_line'
    UNION ALL BY NAME
    SELECT * EXCLUDE (power_flow_mw, losses_mw) FROM measurement WHERE asset_type = 'substation'
),
changes AS (
    SELECT *,
        [power_flow_mw, losses_mw, frequency_hz, voltage_kv, system_load_mw, reliability_index]
            AS measures
    FROM kept
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER (
        PARTITION BY asset_type, asset_id, reading_timestamp ORDER BY extracted_at
    )
)
SELECT asset_type, sha256(asset_code) AS hash_key, reading_timestamp, power_flow_mw, losses_mw,
    frequency_hz, voltage_kv, system_load_mw, reliability_index,
    greatest(extracted_at, since) AS load_date
FROM changes JOIN known_assets USING (asset_type, asset_id)
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY asset_type, asset_id, reading_timestamp)
