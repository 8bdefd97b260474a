-- The incident fact with the current attributes of each type.
-- uses: fact_grid_occurrence, vault_type_lists_load
SELECT f.*, strptime(sk_date::TEXT, '%Y%m%d')::DATE AS day, category, type_level
FROM fact_grid_occurrence f JOIN vault_type_lists_load USING (type_code)
WHERE list_name = 'occurrence_type'
