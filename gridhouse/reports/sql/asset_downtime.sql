-- What reports.queries.asset_downtime returns.
WITH outages AS (
    SELECT * FROM grid_occurrence
    QUALIFY row_number() OVER (PARTITION BY occurrence_id ORDER BY extracted_at DESC) = 1
        AND end_datetime > start_datetime
        AND occurrence_type_id IN (
            SELECT type_id FROM type_catalog WHERE list_name = 'occurrence_type'
            GROUP BY type_id HAVING arg_max(category, extracted_at) = 'Outage'
        )
),
moments AS (
    SELECT asset_type, asset_id, moment, count(*) FILTER (step = 1) AS opened,
        sum(sum(step)) OVER in_time AS running,
        (epoch_us(lead(moment) OVER in_time) - epoch_us(moment)) / 6e7 AS minutes
    FROM (
        SELECT asset_type, asset_id, unnest([start_datetime, end_datetime]) AS moment,
            unnest([1, -1]) AS step
        FROM (SELECT DISTINCT occurrence_id, asset_type, asset_id FROM occurrence_asset)
        JOIN outages USING (occurrence_id)
    )
    GROUP BY asset_type, asset_id, moment
    WINDOW in_time AS (PARTITION BY asset_type, asset_id ORDER BY moment)
),
spells AS (
    SELECT asset_type, asset_id, sum(opened) AS tickets,
        sum(minutes) FILTER (running > 0) AS down, sum(minutes) FILTER (running = 0) AS pause
    FROM (
        SELECT *, count(*) FILTER (running = 0) OVER (
            PARTITION BY asset_type, asset_id ORDER BY moment DESC
        ) AS spell
        FROM moments
    )
    GROUP BY asset_type, asset_id, spell
)
SELECT asset_type, asset_id, sum(tickets)::BIGINT AS tickets, count(*) AS spells,
    sum(down) AS downtime_minutes, max(down) AS longest_spell_minutes,
    avg(pause) AS mean_minutes_between
FROM spells GROUP BY ALL
