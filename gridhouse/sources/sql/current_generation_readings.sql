-- The latest delivery of each generation reading.
SELECT * FROM generation_reading
QUALIFY row_number() OVER (PARTITION BY plant_id, reading_timestamp ORDER BY extracted_at DESC) = 1
