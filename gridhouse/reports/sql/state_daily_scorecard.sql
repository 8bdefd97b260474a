-- Generation, losses, load, tickets, work orders and availability per state and day.
-- uses: placed_fact_rows
SELECT state_code, sk_date,
    sum(generation_output_mw)::DOUBLE / 60 AS generation_mwh,
    sum(losses_mw)::DOUBLE / 60 AS losses_mwh, sum(system_load_mw)::DOUBLE / 60 AS load_mwh,
    count(DISTINCT ticket_number) AS tickets, count(DISTINCT order_number) AS work_orders,
    avg(availability_pct) AS mean_availability_pct
FROM placed_fact_rows GROUP BY ALL
