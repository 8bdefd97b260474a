-- What vault.queries.vault_event_bridge returns.
-- uses: event_links, line_ends, vault_state_links
SELECT event_type, sha256(event_code) AS event_hash_key, l.asset_type,
    sha256(l.asset_code) AS asset_hash_key, sha256(origin_code) AS origin_hash_key,
    sha256(state_code) AS state_hash_key
FROM event_links l
LEFT JOIN line_ends ON line_code = if(l.asset_type = 'transmission_line', l.asset_code, NULL)
LEFT JOIN (SELECT * FROM vault_state_links WHERE is_latest) s
    ON s.asset_type = if(l.asset_type = 'plant', 'plant', 'substation')
    AND s.asset_code = if(l.asset_type = 'transmission_line', origin_code, l.asset_code)
