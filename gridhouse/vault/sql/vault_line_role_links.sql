-- What vault.queries.vault_line_role_links returns.
-- uses: loadable_lines
SELECT line_code, role_code, substation_code,
    sha256(sha256(line_code) || sha256(substation_code) || role_code) AS link_hash_key,
    min(extracted_at) AS load_date,
    load_date = max(load_date) OVER (PARTITION BY line_code, role_code) AS is_latest
FROM (
    SELECT line_code, extracted_at, unnest(['ORIGIN', 'DESTINATION']) AS role_code,
        unnest([origin_code, destination_code]) AS substation_code
    FROM loadable_lines
)
GROUP BY line_code, role_code, substation_code
