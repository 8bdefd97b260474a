-- What vault.queries.vault_state_load returns.
WITH changes AS (
    SELECT state_code, sha256(state_code) AS hash_key, state_name, control_area,
        sha256(state_name || '|' || ifnull(control_area, '∅')) AS hash_diff,
        extracted_at AS load_date
    FROM grid_state
    QUALIFY hash_diff
        IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY state_code ORDER BY extracted_at)
)
SELECT * FROM changes QUALIFY load_date = max(load_date) OVER (PARTITION BY state_code)
