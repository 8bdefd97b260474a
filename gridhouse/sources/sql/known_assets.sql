-- Every asset in any extract, with its code and its first extract.
SELECT asset_type, asset_id, asset_code, min(extracted_at) AS since
FROM (
    SELECT 'plant' AS asset_type, plant_id AS asset_id, plant_code AS asset_code, extracted_at
    FROM plant
    UNION ALL
    SELECT 'substation', substation_id, substation_code, extracted_at FROM substation
    UNION ALL
    SELECT 'transmission_line', line_id, line_code, extracted_at FROM transmission_line
)
GROUP BY ALL
