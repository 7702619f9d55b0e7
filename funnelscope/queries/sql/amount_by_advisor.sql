WITH sums AS (
    SELECT advisor, count(*) FILTER (won) AS won,
           coalesce(sum(amount) FILTER (won), 0)::DECIMAL(28, 2) AS total_amount
    FROM live_portfolio
    GROUP BY ROLLUP (advisor)
    HAVING count(*) > 0
)
SELECT coalesce(advisor, 'TOTAL') AS advisor,
       if(sums.advisor IS NULL, NULL, row_number() OVER (
           ORDER BY sums.advisor IS NULL, total_amount DESC, folded(sums.advisor), sums.advisor
       ))::INT AS place,
       won, total_amount, if(won = 0, 0, total_amount::DOUBLE / won) AS average_amount
FROM sums
