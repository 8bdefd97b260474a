-- What reports.queries.assets_as_of_date returns.
-- uses: asset_versions
SELECT asset_type, asset_code,
    past.version_start AS start_then, past.status AS status_then, past.rating AS rating_then,
    present.version_start AS start_now, present.status AS status_now, present.rating AS rating_now,
    start_then IS DISTINCT FROM start_now AS changed
FROM asset_versions present
LEFT JOIN (
    SELECT * FROM asset_versions
    WHERE valid_from <= DATE '2026-01-07' AND DATE '2026-01-07' < valid_until
) past USING (asset_type, asset_code)
WHERE present.valid_until = DATE 'infinity'
