-- Distinct incident rows whose type is known.
SELECT DISTINCT o.*, t.type_code
FROM grid_occurrence o
JOIN type_catalog t ON t.list_name = 'occurrence_type' AND t.type_id = o.occurrence_type_id
