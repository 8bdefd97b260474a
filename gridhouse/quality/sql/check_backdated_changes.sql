-- What quality.queries.check_backdated_changes returns.
-- uses: judged_changes
SELECT table_name, business_key, satellite, extracted_at, effective_date,
    open_start AS open_start_date
FROM judged_changes WHERE verdict = 'refused'
