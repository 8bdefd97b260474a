-- What reports.queries.outage_duration returns.
-- uses: typed_occurrences
WITH outages AS (
    SELECT DISTINCT ticket_number, type_level,
        if(duration_minutes >= 0, duration_minutes, NULL) AS minutes
    FROM typed_occurrences WHERE category = 'Outage'
)
SELECT type_level IS NULL AS is_total, ifnull(type_level, 'ALL') AS severity_level,
    count(*) AS tickets, count(minutes) AS timed_tickets, avg(minutes) AS mean_minutes,
    median(minutes::DOUBLE) AS median_minutes, max(minutes) AS max_minutes
FROM outages GROUP BY ROLLUP (type_level)
