-- What reports.queries.transmission_bottlenecks returns.
-- uses: fact_energy_transmission
WITH totals AS (
    SELECT line_code, count(*) AS minutes, (sum(power_flow_mw) * 100)::BIGINT AS flow,
        (sum(losses_mw) * 100)::BIGINT AS losses
    FROM fact_energy_transmission WHERE power_flow_mw > 0 AND losses_mw >= 0 GROUP BY ALL
)
SELECT line_code, minutes, flow / minutes / 100 AS mean_flow_mw, losses / flow AS loss_ratio,
    percent_rank() OVER (ORDER BY flow / minutes) AS flow_rank,
    percent_rank() OVER (ORDER BY losses / flow) AS loss_rank,
    flow_rank >= 0.75 AND loss_rank >= 0.75 AS is_bottleneck
FROM totals
