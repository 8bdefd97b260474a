-- The three list dimensions without their surrogate keys.
-- uses: vault_state_load, vault_type_lists_load
SELECT 'dim_state' AS dimension, state_code AS code, hash_key, state_name, control_area
FROM vault_state_load
UNION ALL BY NAME
SELECT 'dim_' || list_name AS dimension, type_code AS code, hash_key, category, subtype, type_level
FROM vault_type_lists_load
