-- The latest delivery of each status snapshot.
SELECT * FROM asset_status
QUALIFY row_number() OVER (
    PARTITION BY asset_type, asset_id, snapshot_date ORDER BY extracted_at DESC
) = 1
