-- What vault.queries.vault_type_lists_load returns.
WITH changes AS (
    SELECT list_name, type_code, sha256(type_code) AS hash_key, category, subtype, type_level,
        sha256(category || '|' || ifnull(subtype, '∅') || '|' || type_level) AS hash_diff,
        extracted_at AS load_date
    FROM type_catalog
    WHERE list_name IN ('occurrence_type', 'maintenance_type')
    QUALIFY hash_diff IS DISTINCT FROM
        lag(hash_diff) OVER (PARTITION BY list_name, type_code ORDER BY extracted_at)
)
SELECT * FROM changes QUALIFY load_date = max(load_date) OVER (PARTITION BY list_name, type_code)
