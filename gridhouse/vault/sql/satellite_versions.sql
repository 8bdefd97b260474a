-- The versions of all versioned satellites; extracted_at names the delivery that holds the values.
-- uses: judged_changes
SELECT table_name, satellite, business_key, sha256(business_key) AS hash_key,
    effective_date AS start_date,
    lead(effective_date) OVER (
        PARTITION BY table_name, satellite, business_key ORDER BY effective_date
    ) AS end_date,
    arg_max(hash_diff, turn) AS hash_diff,
    max(extracted_at) AS extracted_at
FROM judged_changes
WHERE verdict = 'accepted'
GROUP BY table_name, satellite, business_key, effective_date
