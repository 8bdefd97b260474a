-- The maintenance fact with the current attributes of each type.
-- uses: fact_maintenance, vault_type_lists_load
SELECT f.*, strptime(sk_date::TEXT, '%Y%m%d')::DATE AS day, category, type_level
FROM fact_maintenance f JOIN vault_type_lists_load USING (type_code)
WHERE list_name = 'maintenance_type'
