-- The last reading of each substation and line in each minute, with its labels.
-- uses: current_measurements, known_assets, asset_versions
SELECT * REPLACE (
        if(asset_type = 'substation', reliability_index, NULL) AS reliability_index,
        if(asset_type = 'substation', system_load_mw, NULL) AS system_load_mw
    ),
    reading_timestamp::DATE AS day, date_trunc('minute', reading_timestamp) AS minute,
    strftime(day, '%Y%m%d')::INT AS sk_date,
    date_diff('minute', day, minute)::INT AS sk_time_of_day
FROM current_measurements
JOIN known_assets USING (asset_type, asset_id)
JOIN asset_versions USING (asset_type, asset_code)
WHERE asset_type <> 'plant' AND day >= valid_from AND day < valid_until
QUALIFY reading_timestamp = max(reading_timestamp) OVER (PARTITION BY asset_type, asset_id, minute)
