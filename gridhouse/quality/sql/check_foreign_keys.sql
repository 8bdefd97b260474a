-- What quality.queries.check_foreign_keys returns.
-- uses: current_generation_readings
WITH uses (reference, parent, id) AS (
    SELECT 'plant.state_id', 'state', arg_max(state_id, extracted_at) FROM plant GROUP BY plant_id
    UNION ALL
    SELECT 'substation.state_id', 'state', arg_max(state_id, extracted_at)
    FROM substation GROUP BY substation_id
    UNION ALL
    SELECT 'transmission_line.origin_substation_id', 'substation',
        arg_max(origin_substation_id, extracted_at)
    FROM transmission_line GROUP BY line_id
    UNION ALL
    SELECT 'transmission_line.destination_substation_id', 'substation',
        arg_max(destination_substation_id, extracted_at)
    FROM transmission_line GROUP BY line_id
    UNION ALL
    SELECT 'generation_reading.plant_id', 'plant', plant_id FROM current_generation_readings
    UNION ALL
    SELECT 'grid_occurrence.occurrence_type_id', 'occurrence_type',
        arg_max(occurrence_type_id, extracted_at)
    FROM grid_occurrence GROUP BY occurrence_id
    UNION ALL
    SELECT 'work_order.maintenance_type_id', 'maintenance_type',
        arg_max(maintenance_type_id, extracted_at)
    FROM work_order GROUP BY work_order_id
    UNION ALL
    SELECT 'occurrence_asset.occurrence_id', 'occurrence', occurrence_id
    FROM occurrence_asset GROUP BY occurrence_id, asset_type, asset_id
    UNION ALL
    SELECT 'work_order_asset.work_order_id', 'work_order', work_order_id
    FROM work_order_asset GROUP BY work_order_id, asset_type, asset_id
),
parents (parent, id) AS (
    SELECT 'state', state_id FROM grid_state
    UNION SELECT 'substation', substation_id FROM substation
    UNION SELECT 'plant', plant_id FROM plant
    UNION SELECT list_name, type_id FROM type_catalog WHERE list_name LIKE '%_type'
    UNION SELECT 'occurrence', occurrence_id FROM grid_occurrence
    UNION SELECT 'work_order', work_order_id FROM work_order
)
SELECT reference, count(u.id) AS checked_rows, count(u.id) FILTER (p.id IS NULL) AS orphan_rows,
    count(DISTINCT u.id) FILTER (p.id IS NULL) AS orphan_ids
FROM unnest([
    'plant.state_id', 'substation.state_id', 'transmission_line.origin_substation_id',
    'transmission_line.destination_substation_id', 'generation_reading.plant_id',
    'grid_occurrence.occurrence_type_id', 'work_order.maintenance_type_id',
    'occurrence_asset.occurrence_id', 'work_order_asset.work_order_id'
]) AS declared (reference)
LEFT JOIN uses u USING (reference)
LEFT JOIN parents p ON p.parent = u.parent AND p.id = u.id
GROUP BY reference
