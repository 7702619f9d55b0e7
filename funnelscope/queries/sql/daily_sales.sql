WITH sold AS (
    SELECT * FROM live_portfolio WHERE first_won_ts::DATE = DATE '2026-09-29'
)
SELECT row_number() OVER (ORDER BY advisor, lead_id) AS place, advisor, lead_id, 1::BIGINT AS sales,
       first_won_ts, funnel, stage, business_status, amount::DECIMAL(28, 2) AS amount
FROM sold
UNION ALL BY NAME
SELECT count(*) + 1 AS place, 'TOTAL' AS advisor, count(*) AS sales,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM sold
HAVING count(*) > 0
