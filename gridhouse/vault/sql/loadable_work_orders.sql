-- Distinct work order rows whose type is known.
SELECT DISTINCT w.*, t.type_code
FROM work_order w
JOIN type_catalog t ON t.list_name = 'maintenance_type' AND t.type_id = w.maintenance_type_id
