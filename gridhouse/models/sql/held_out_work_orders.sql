-- What models.queries.overdue_risk_model returns, without the risk itself.
SELECT work_order_id, scheduled_date, overdue_flag FROM work_order
QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY extracted_at DESC) = 1
    AND scheduled_date >= '2026-01-15'
