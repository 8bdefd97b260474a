-- The latest delivery of each measurement.
SELECT * FROM measurement
QUALIFY row_number() OVER (
    PARTITION BY asset_type, asset_id, reading_timestamp ORDER BY extracted_at DESC
) = 1
