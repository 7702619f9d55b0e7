SELECT advisor, sale_day, count(*) FILTER (won_on = sale_day) AS sales,
       coalesce(sum(p.amount) FILTER (won_on = sale_day), 0)::DECIMAL(28, 2) AS amount,
       coalesce(sum(p.amount) FILTER (won_on BETWEEN DATE '2026-09-01' AND sale_day),
           0)::DECIMAL(28, 2)
           AS running_amount,
       count(*) FILTER (won_on BETWEEN sale_day - 6 AND sale_day) AS sales_7d
FROM (SELECT advisor, amount, first_won_ts::DATE AS won_on FROM live_portfolio) p,
     (SELECT cutoff::DATE AS sale_day FROM report_moments WHERE moment <> 'live')
GROUP BY advisor, sale_day
