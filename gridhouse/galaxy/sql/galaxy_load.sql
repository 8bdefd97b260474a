-- The size and the range of dates of each of the 15 galaxy tables, empty ones too.
-- uses: galaxy_rows
WITH names (table_name) AS (
    SELECT 'dim_' || unnest([
        'date', 'time_of_day', 'junk_flags', 'state', 'occurrence_type', 'maintenance_type',
        'power_plant', 'substation', 'transmission_line'
    ])
    UNION ALL
    SELECT 'fact_' || unnest([
        'energy_generation', 'energy_transmission', 'power_system_monitoring', 'grid_occurrence',
        'maintenance', 'asset_status'
    ])
)
SELECT table_name, count(row_id) AS row_count,
    min(sk_date) AS first_sk_date, max(sk_date) AS last_sk_date
FROM names LEFT JOIN galaxy_rows USING (table_name)
GROUP BY table_name
