SELECT advisor, lead_id,
       CASE WHEN c.category IS NULL THEN 'only_live' WHEN l.category IS NULL THEN 'only_cutoff'
            ELSE 'moved' END AS drift,
       c.category AS cutoff_category, l.category AS live_category
FROM live_portfolio l
FULL JOIN (SELECT * FROM portfolios_by_cutoff WHERE moment = '2026-09-29') c
    USING (advisor, lead_id)
WHERE c.category IS DISTINCT FROM l.category
