-- Every delivery to a versioned satellite, taken one at a time, with the verdict on it and the
-- start of the version that is open afterwards.
-- uses: loadable_plants, loadable_substations, loadable_lines
-- uses: loadable_occurrences, loadable_work_orders
WITH RECURSIVE texts (table_name, satellite, business_key, extracted_at, last_updated, parts) AS (
    SELECT 'plant', 'attributes', plant_code, extracted_at, last_updated,
        [plant_name, plant_type, installed_capacity::TEXT, commissioning_date::TEXT, operator_name]
    FROM loadable_plants
    UNION ALL
    SELECT 'plant', 'status', plant_code, extracted_at, last_updated, [status]
    FROM loadable_plants
    UNION ALL
    SELECT 'substation', 'attributes', substation_code, extracted_at, last_updated,
        [substation_name, voltage_level_kv::TEXT, substation_type]
    FROM loadable_substations
    UNION ALL
    SELECT 'substation', 'status', substation_code, extracted_at, last_updated, [status]
    FROM loadable_substations
    UNION ALL
    SELECT 'transmission_line', 'attributes', line_code, extracted_at, last_updated,
        [line_code, voltage_level_kv::TEXT, length_km::TEXT, circuit_type]
        || [origin_latitude, origin_longitude, destination_latitude, destination_longitude,
            midpoint_latitude, midpoint_longitude]::TEXT[]
    FROM loadable_lines
    UNION ALL
    SELECT 'transmission_line', 'status', line_code, extracted_at, last_updated, [status]
    FROM loadable_lines
    UNION ALL
    SELECT 'grid_occurrence', 'detail', ticket_number, extracted_at, last_updated,
        [type_code, start_datetime::TEXT, end_datetime::TEXT, resolved_flag::TEXT,
         affected_load_mw::TEXT, customers_affected::TEXT]
    FROM loadable_occurrences
    UNION ALL
    SELECT 'work_order', 'detail', order_number, extracted_at, last_updated,
        [type_code, scheduled_date::TEXT, planned_duration_hours::TEXT,
         actual_duration_hours::TEXT, cost::TEXT, overdue_flag::TEXT, asset_availability_pct::TEXT]
    FROM loadable_work_orders
),
changes AS MATERIALIZED (
    SELECT table_name, satellite, business_key, extracted_at,
        last_updated::DATE AS effective_date,
        sha256(array_to_string([ifnull(part, '∅') FOR part IN parts], '|')) AS hash_diff,
        row_number() OVER (
            PARTITION BY table_name, satellite, business_key ORDER BY extracted_at
        ) AS turn
    FROM texts
),
replay AS (
    SELECT *, 'accepted' AS verdict, effective_date AS open_start, hash_diff AS open_hash
    FROM changes WHERE turn = 1
    UNION ALL
    SELECT c.*,
        CASE WHEN c.hash_diff = r.open_hash THEN 'same'
             WHEN c.effective_date < r.open_start THEN 'refused'
             ELSE 'accepted' END AS outcome,
        if(outcome = 'accepted', c.effective_date, r.open_start),
        if(outcome = 'accepted', c.hash_diff, r.open_hash)
    FROM replay r JOIN changes c USING (table_name, satellite, business_key)
    WHERE c.turn = r.turn + 1
)
SELECT * FROM replay
