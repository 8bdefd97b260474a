-- What reports.queries.occurrence_type_frequency returns.
-- uses: fact_grid_occurrence, vault_type_lists_load
SELECT type_code, category, subtype, type_level AS severity_level,
    count(DISTINCT ticket_number) AS tickets, count(ticket_number) AS asset_rows,
    tickets / nullif(sum(tickets) OVER (), 0) AS share,
    rank() OVER (ORDER BY tickets DESC)::INT AS frequency_rank
FROM vault_type_lists_load LEFT JOIN fact_grid_occurrence USING (type_code)
WHERE list_name = 'occurrence_type'
GROUP BY type_code, category, subtype, type_level
