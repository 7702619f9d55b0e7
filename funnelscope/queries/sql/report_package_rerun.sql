WITH packages AS (
    SELECT if(status_no = max(status_no) OVER (), 'solo_', 'resto_') AS prefix,
           folded(business_status) AS status_key
    FROM business_statuses
)
SELECT prefix, advisor, count(*) AS leads, count(*) FILTER (won) AS won
FROM live_portfolio
JOIN (SELECT DISTINCT prefix, lead_id FROM lead_statuses JOIN packages USING (status_key))
    USING (lead_id)
GROUP BY prefix, advisor
