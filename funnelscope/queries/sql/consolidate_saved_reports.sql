WITH counts AS (
    SELECT folder, advisor AS name, count(*) FILTER (category_no = 1) AS wins,
           count(*) FILTER (category_no <= 6) AS closable, count(*) AS assigned,
           if(closable = 0, 0, wins / closable) AS net_rate, wins / assigned AS gross_rate,
           coalesce(sum(amount) FILTER (category_no = 1), 0)::DECIMAL(28, 2) AS won_amount
    FROM saved_states_union JOIN report_categories USING (category)
    GROUP BY folder, ROLLUP (advisor)
)
SELECT folder, coalesce(name, 'TOTAL') AS advisor,
       if(name IS NULL, NULL, row_number() OVER (
           PARTITION BY folder ORDER BY name IS NULL, net_rate DESC, wins DESC, folded(name), name
       ))::INT AS place,
       wins AS won, closable, assigned, net_rate, gross_rate, won_amount
FROM counts
