-- The assets that incidents and work orders touch, by code, and when each link could first be made.
-- uses: known_assets
SELECT 'occurrence' AS event_type, ticket_number AS event_code, asset_type, asset_code,
    greatest(min(l.extracted_at), min(e.extracted_at), min(since)) AS load_date
FROM occurrence_asset l
JOIN grid_occurrence e USING (occurrence_id)
JOIN known_assets USING (asset_type, asset_id)
GROUP BY ALL
UNION ALL
SELECT 'work_order', order_number, asset_type, asset_code,
    greatest(min(l.extracted_at), min(e.extracted_at), min(since))
FROM work_order_asset l
JOIN work_order e USING (work_order_id)
JOIN known_assets USING (asset_type, asset_id)
GROUP BY ALL
