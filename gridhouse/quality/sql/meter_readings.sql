-- The distinct reading timestamps of every meter, as written.
SELECT 'generation_reading' AS feed, 'plant' AS asset_type, plant_id AS asset_id, reading_timestamp
FROM generation_reading
UNION
SELECT 'measurement', asset_type, asset_id, reading_timestamp FROM measurement
