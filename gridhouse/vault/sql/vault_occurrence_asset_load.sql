-- What vault.queries.vault_occurrence_asset_load returns.
-- uses: event_links
SELECT asset_type, sha256(sha256(event_code) || sha256(asset_code)) AS link_hash_key,
    sha256(event_code) AS occurrence_hash_key, sha256(asset_code) AS asset_hash_key, load_date
FROM event_links WHERE event_type = 'occurrence'
