-- What galaxy.queries.dim_date returns.
-- uses: vault_generation_load, vault_measurement_load, vault_asset_status_load
-- uses: vault_occurrence_load, vault_work_order_load
WITH covered (d) AS (
    SELECT unnest([DATE '2000-01-01', DATE '2050-12-31'])
    UNION SELECT reading_timestamp::DATE FROM vault_generation_load
    UNION SELECT reading_timestamp::DATE FROM vault_measurement_load
    UNION SELECT snapshot_date FROM vault_asset_status_load
    UNION SELECT start_datetime::DATE FROM vault_occurrence_load
    UNION SELECT scheduled_date FROM vault_work_order_load
)
SELECT strftime(d, '%Y%m%d')::INT AS sk_date, d AS full_date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, format('Q{} {}', quarter(d), year(d)) AS quarter_name,
    month(d)::INT AS month, monthname(d) AS month_name, week(d)::INT AS week_number,
    day(d)::INT AS day, dayofyear(d)::INT AS day_of_year, dayname(d) AS day_of_week,
    dayname(d) LIKE 'S%' AS is_weekend, ((month(d) + 5) // 6)::INT AS semester,
    false AS holiday_flag, day(d) = 1 AS month_start_flag, day(d + 1) = 1 AS month_end_flag
FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM covered)
