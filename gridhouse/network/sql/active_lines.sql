-- The lines whose latest delivery is active and joins two different active substations.
-- uses: active_substations
SELECT line_id, line_code, origin_substation_id, destination_substation_id FROM transmission_line
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) = 1
    AND status = 'Active' AND origin_substation_id <> destination_substation_id
    AND origin_substation_id IN (SELECT substation_id FROM active_substations)
    AND destination_substation_id IN (SELECT substation_id FROM active_substations)
