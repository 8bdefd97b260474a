-- What models.queries.line_loss_model returns.
-- uses: current_measurements
SELECT asset_id AS line_id, count(*) AS readings,
    regr_intercept(losses_mw, power_flow_mw ** 2) AS fixed_loss_mw,
    regr_slope(losses_mw, power_flow_mw ** 2) AS loss_coefficient,
    if(count(DISTINCT losses_mw) > 1, corr(losses_mw, power_flow_mw ** 2) ** 2, NULL) AS r_squared
FROM current_measurements
WHERE asset_type = 'transmission_line' AND power_flow_mw >= 0 AND losses_mw >= 0
GROUP BY asset_id HAVING readings >= 30 AND count(DISTINCT power_flow_mw) > 1
