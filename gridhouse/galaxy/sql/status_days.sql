-- The current status snapshots with their labels.
-- uses: current_snapshots, known_assets, asset_versions
SELECT * FROM current_snapshots
JOIN known_assets USING (asset_type, asset_id)
JOIN asset_versions USING (asset_type, asset_code)
WHERE snapshot_date >= valid_from AND snapshot_date < valid_until
