SELECT advisor, lead_id,
       row_number() OVER (PARTITION BY advisor ORDER BY category_no, idle_days DESC, lead_id)
           AS place,
       category, stage, idle_days, idle_label
FROM live_portfolio JOIN report_categories USING (category)
