-- What vault.queries.vault_hubs returns.
-- uses: loadable_plants, loadable_substations, loadable_lines
-- uses: loadable_occurrences, loadable_work_orders
SELECT hub, business_key, sha256(business_key) AS hash_key, min(extracted_at) AS load_date,
    'OLTP' AS record_source
FROM (
    SELECT 'hub_state' AS hub, state_code AS business_key, extracted_at FROM grid_state
    UNION ALL SELECT 'hub_' || list_name, type_code, extracted_at FROM type_catalog
        WHERE list_name IN ('occurrence_type', 'maintenance_type')
    UNION ALL SELECT 'hub_power_plant', plant_code, extracted_at FROM loadable_plants
    UNION ALL SELECT 'hub_substation', substation_code, extracted_at FROM loadable_substations
    UNION ALL SELECT 'hub_transmission_line', line_code, extracted_at FROM loadable_lines
    UNION ALL SELECT 'hub_occurrence', ticket_number, extracted_at FROM loadable_occurrences
    UNION ALL SELECT 'hub_work_order', order_number, extracted_at FROM loadable_work_orders
)
GROUP BY ALL
