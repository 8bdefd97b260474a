-- Distinct line rows whose two ends are known.
SELECT DISTINCT l.*, o.substation_code AS origin_code, d.substation_code AS destination_code
FROM transmission_line l
JOIN substation o ON o.substation_id = l.origin_substation_id
JOIN substation d ON d.substation_id = l.destination_substation_id
