SELECT advisor, lead_id, advisor_place,
       row_number() OVER (PARTITION BY advisor ORDER BY lead_id) AS lead_place,
       stage, category, won, funnel, created_ts, business_status, ruling_date, loss_reason, last_ts,
       idle_label, movements, route, mailbox, origin, amount
FROM live_portfolio
JOIN lead_route USING (lead_id, movements)
JOIN (SELECT advisor, place AS advisor_place FROM build_reports_live) USING (advisor)
