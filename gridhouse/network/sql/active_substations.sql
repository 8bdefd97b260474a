-- The substations whose latest delivery is active.
SELECT substation_id, substation_code FROM substation
GROUP BY ALL HAVING arg_max(status, extracted_at) = 'Active'
