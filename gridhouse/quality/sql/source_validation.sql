-- The distinct rows that break each declared value rule. A verdict is named '<column> <rule>'.
WITH verdicts (table_name, broken) AS (
    SELECT 'grid_state', MAP {
        'state_code length': length(state_code) > 10,
        'state_name length': length(state_name) > 50,
        'control_area length': length(control_area) > 50
    } FROM (SELECT DISTINCT * FROM grid_state)
    UNION ALL SELECT 'type_catalog', MAP {
        'list_name list': list_name NOT IN ('occurrence_type', 'maintenance_type'),
        'type_code length': length(type_code) > 10,
        'subtype length': length(subtype) > 50,
        'category list': CASE list_name
            WHEN 'occurrence_type'
                THEN category NOT IN ('Outage', 'Equipment Failure', 'Alarm', 'Emergency')
            WHEN 'maintenance_type' THEN category NOT IN ('Preventive', 'Corrective') END,
        'type_level list': CASE list_name
            WHEN 'occurrence_type' THEN type_level NOT IN ('Low', 'Medium', 'High', 'Critical')
            WHEN 'maintenance_type' THEN type_level NOT IN ('Low', 'Medium', 'High', 'Urgent') END
    } FROM (SELECT DISTINCT * FROM type_catalog)
    UNION ALL SELECT 'plant', MAP {
        'plant_code length': length(plant_code) > 20,
        'plant_name length': length(plant_name) > 100,
        'plant_type list': plant_type NOT IN ('Hydro', 'Thermal', 'Wind', 'Solar', 'Nuclear'),
        'installed_capacity range': installed_capacity <= 0,
        'operator_name length': length(operator_name) > 100,
        'status list': status NOT IN ('Active', 'Decommissioned', 'Under Construction')
    } FROM (SELECT DISTINCT * FROM plant)
    UNION ALL SELECT 'substation', MAP {
        'substation_code length': length(substation_code) > 20,
        'substation_name length': length(substation_name) > 100,
        'voltage_level_kv range': voltage_level_kv <= 0,
        'substation_type list': substation_type NOT IN ('Step-up', 'Step-down', 'Switching'),
        'status list': status NOT IN ('Active', 'Decommissioned', 'Planned')
    } FROM (SELECT DISTINCT * FROM substation)
    UNION ALL SELECT 'transmission_line', MAP {
        'line_code length': length(line_code) > 20,
        'line_name length': length(line_name) > 100,
        'voltage_level_kv range': voltage_level_kv <= 0,
        'length_km range': length_km <= 0,
        'circuit_type list': circuit_type NOT IN ('AC', 'DC'),
        'status list': status NOT IN ('Active', 'Decommissioned', 'Planned'),
        'origin_latitude range': abs(origin_latitude) > 90,
        'origin_longitude range': abs(origin_longitude) > 180,
        'destination_latitude range': abs(destination_latitude) > 90,
        'destination_longitude range': abs(destination_longitude) > 180,
        'midpoint_latitude range': abs(midpoint_latitude) > 90,
        'midpoint_longitude range': abs(midpoint_longitude) > 180
    } FROM (SELECT DISTINCT * FROM transmission_line)
    UNION ALL SELECT 'generation_reading', MAP {
        'generation_output_mw range': generation_output_mw < 0,
        'available_capacity_mw range': available_capacity_mw < 0
    } FROM (SELECT DISTINCT * FROM generation_reading)
    UNION ALL SELECT 'measurement', MAP {
        'asset_type list': asset_type NOT IN ('substation', 'transmission_line'),
        'power_flow_mw range': power_flow_mw < 0,
        'losses_mw range': losses_mw < 0,
        'frequency_hz range': frequency_hz < 45 OR frequency_hz > 65,
        'voltage_kv range': voltage_kv <= 0,
        'system_load_mw range': system_load_mw < 0,
        'reliability_index range': reliability_index < 0 OR reliability_index > 1,
        'power_flow_mw substation_power': asset_type = 'substation' AND power_flow_mw IS NOT NULL,
        'losses_mw substation_power': asset_type = 'substation' AND losses_mw IS NOT NULL
    } FROM (SELECT DISTINCT * FROM measurement)
    UNION ALL SELECT 'grid_occurrence', MAP {
        'ticket_number length': length(ticket_number) > 20,
        'affected_load_mw range': affected_load_mw < 0,
        'customers_affected range': customers_affected < 0
    } FROM (SELECT DISTINCT * FROM grid_occurrence)
    UNION ALL SELECT 'work_order', MAP {
        'order_number length': length(order_number) > 20,
        'planned_duration_hours range': planned_duration_hours <= 0,
        'actual_duration_hours range': actual_duration_hours < 0,
        'cost range': cost < 0,
        'asset_availability_pct range': asset_availability_pct < 0 OR asset_availability_pct > 100
    } FROM (SELECT DISTINCT * FROM work_order)
    UNION ALL SELECT 'occurrence_asset', MAP {
        'asset_type list': asset_type NOT IN ('plant', 'substation', 'transmission_line')
    } FROM (SELECT DISTINCT * FROM occurrence_asset)
    UNION ALL SELECT 'work_order_asset', MAP {
        'asset_type list': asset_type NOT IN ('plant', 'substation', 'transmission_line')
    } FROM (SELECT DISTINCT * FROM work_order_asset)
    UNION ALL SELECT 'asset_status', MAP {
        'asset_type list': asset_type NOT IN ('plant', 'substation', 'transmission_line'),
        'availability_pct range': availability_pct < 0 OR availability_pct > 100
    } FROM (SELECT DISTINCT * FROM asset_status)
)
SELECT table_name, split_part(verdict.key, ' ', 1) AS column_name,
    split_part(verdict.key, ' ', 2) AS rule,
    count(*) FILTER (verdict.value) AS bad_rows, count(*) AS checked_rows
FROM (SELECT table_name, unnest(map_entries(broken)) AS verdict FROM verdicts)
GROUP BY ALL HAVING bad_rows > 0
