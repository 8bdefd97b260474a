-- The periods of all asset dimension versions, and the attribute version that each shows.
-- uses: vault_plant_load, vault_substation_load, vault_line_load
WITH history (asset_type, asset_code, satellite, start_date, tracked) AS (
    SELECT 'plant', plant_code, satellite, start_date,
        [installed_capacity_mw::TEXT, operator_name, status]
    FROM vault_plant_load
    UNION ALL
    SELECT 'substation', substation_code, satellite, start_date, [voltage_level_kv::TEXT, status]
    FROM vault_substation_load
    UNION ALL
    SELECT 'transmission_line', line_code, satellite, start_date, [voltage_level_kv::TEXT, status]
    FROM vault_line_load
),
states AS (
    SELECT asset_type, asset_code, b.start_date AS boundary,
        max(h.start_date) FILTER (h.satellite = 'attributes') AS attributes_start,
        arg_max(h.tracked, h.start_date) FILTER (h.satellite = 'attributes') AS attributes,
        arg_max(h.tracked[-1], h.start_date) FILTER (h.satellite = 'status') AS status
    FROM history b JOIN history h USING (asset_type, asset_code)
    WHERE h.start_date <= b.start_date
    GROUP BY ALL
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY asset_type, asset_code ORDER BY boundary)
        - row_number() OVER (
            PARTITION BY asset_type, asset_code, attributes, status ORDER BY boundary
        ) AS run
    FROM states
)
SELECT asset_type, asset_code, min(boundary) AS start_date,
    lead(min(boundary)) OVER (PARTITION BY asset_type, asset_code ORDER BY min(boundary))
        AS end_date,
    max(boundary) AS last_boundary, max(attributes_start) AS attributes_start, status
FROM runs
GROUP BY asset_type, asset_code, attributes, status, run
