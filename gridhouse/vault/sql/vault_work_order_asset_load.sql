-- What vault.queries.vault_work_order_asset_load returns.
-- uses: event_links
SELECT asset_type, sha256(sha256(event_code) || sha256(asset_code)) AS link_hash_key,
    sha256(event_code) AS work_order_hash_key, sha256(asset_code) AS asset_hash_key, load_date
FROM event_links WHERE event_type = 'work_order'
