WITH sums AS (
    SELECT advisor, c.category, count(*) AS total,
           count(*) FILTER (c.category IN (p.category, 'TOTAL')) AS leads,
           sum(round(idle_days * 100)::BIGINT) FILTER (c.category IN (p.category, 'TOTAL'))
               AS hundredths
    FROM live_portfolio p, (SELECT category FROM report_categories UNION SELECT 'TOTAL') c
    GROUP BY ALL
)
SELECT advisor, category, leads, leads / total AS share,
       round_even(hundredths::DOUBLE / leads, 0) / 100 AS mean_idle_days
FROM sums
