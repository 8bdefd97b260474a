-- Each line's latest origin and destination.
-- uses: vault_line_role_links
SELECT line_code,
    max(substation_code) FILTER (role_code = 'ORIGIN') AS origin_code,
    max(substation_code) FILTER (role_code = 'DESTINATION') AS destination_code
FROM vault_line_role_links WHERE is_latest GROUP BY line_code
