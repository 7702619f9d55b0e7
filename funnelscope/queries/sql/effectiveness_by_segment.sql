SELECT coalesce(advisor, 'TOTAL') AS advisor, coalesce(origin, 'TOTAL') AS origin,
       coalesce(status, 'TOTAL') AS status, count(*) FILTER (category_no = 1) AS won,
       count(*) FILTER (category_no <= 6) AS closable, count(*) AS assigned,
       coalesce(count(*) FILTER (category_no = 1) / nullif(closable, 0), 0) AS net_rate,
       count(*) FILTER (category_no = 1) / assigned AS gross_rate,
       coalesce(sum(amount) FILTER (category_no = 1), 0)::DECIMAL(28, 2) AS won_amount
FROM live_portfolio JOIN chosen_intake_rows USING (lead_id, origin) JOIN report_categories
    USING (category)
GROUP BY CUBE (advisor, origin, status)
HAVING count(*) > 0
