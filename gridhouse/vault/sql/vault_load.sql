-- The rows and open versions of each of the 34 vault tables, empty ones too.
-- uses: vault_rows
WITH names (table_name) AS (
    SELECT 'hub_' || unnest([
        'state', 'occurrence_type', 'maintenance_type', 'power_plant', 'substation',
        'transmission_line', 'occurrence', 'work_order'
    ])
    UNION ALL
    SELECT 'link_' || event || '_' || unnest(['power_plant', 'substation', 'transmission_line'])
    FROM (VALUES ('occurrence'), ('work_order')) AS events (event)
    UNION ALL
    SELECT 'link_' || unnest([
        'power_plant_state', 'substation_state', 'transmission_line_substation'
    ])
    UNION ALL
    SELECT 'sat_' || asset || '_' || unnest(['attributes', 'status', 'daily_snapshot'])
    FROM (VALUES ('power_plant'), ('substation'), ('line')) AS assets (asset)
    UNION ALL
    SELECT 'sat_' || unnest([
        'state_attributes', 'occurrence_type_attributes', 'maintenance_type_attributes',
        'occurrence_detail', 'work_order_detail', 'substation_measurement', 'line_measurement',
        'gen_reading'
    ])
)
SELECT table_name, count(row_id) AS row_count,
    CASE WHEN regexp_matches(table_name, '(plant|substation|line)_(attributes|status)|detail')
        THEN count(*) FILTER (is_open) END AS open_rows
FROM names LEFT JOIN vault_rows USING (table_name)
GROUP BY table_name
