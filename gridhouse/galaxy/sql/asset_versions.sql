-- The versions of all assets, cut where a line's origin begins or changes so that each piece,
-- from valid_from up to valid_until, has one state or none.
-- uses: plant_versions, substation_versions, line_versions
WITH versions AS (
    SELECT 'plant' AS asset_type, plant_code AS asset_code, start_date, end_date, status,
        installed_capacity_mw AS rating, plant_type, commissioning_date, state_code
    FROM plant_versions
    UNION ALL BY NAME
    SELECT 'substation' AS asset_type, substation_code AS asset_code, start_date, end_date, status,
        voltage_level_kv AS rating, state_code
    FROM substation_versions
    UNION ALL BY NAME
    SELECT 'transmission_line' AS asset_type, line_code AS asset_code, start_date, end_date, status,
        voltage_level_kv AS rating, state_code, state_from, state_until
    FROM line_versions
    JOIN line_ends USING (line_code)
    LEFT JOIN (
        SELECT substation_code AS origin_code, state_code,
            start_date AS state_from, end_date AS state_until
        FROM substation_versions
        UNION ALL
        SELECT substation_code, NULL, NULL, min(start_date)
        FROM substation_versions GROUP BY substation_code
    ) USING (origin_code)
)
SELECT * EXCLUDE (start_date, end_date), start_date AS version_start, end_date AS version_end,
    greatest(start_date, state_from) AS valid_from,
    least(end_date, state_until, DATE 'infinity') AS valid_until
FROM versions
