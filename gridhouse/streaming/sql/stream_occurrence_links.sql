-- What streaming.queries.stream_occurrence_links returns.
-- uses: event_links
SELECT event_code AS ticket_number, asset_type, asset_code,
    sha256(sha256(event_code) || sha256(asset_code)) AS link_hash_key
FROM event_links WHERE event_type = 'occurrence'
