WITH counts AS (
    SELECT moment, coalesce(advisor, 'TOTAL') AS advisor, grouping(advisor) = 0 AS is_advisor,
           count(*) FILTER (category_no = 1) AS won, count(*) FILTER (category_no = 2) AS offer,
           count(*) FILTER (category_no = 3) AS offer_waiting,
           count(*) FILTER (category_no = 4) AS documentation,
           count(*) FILTER (category_no = 5) AS captured, count(*) FILTER (category_no = 6) AS lost,
           count(*) FILTER (category_no = 7) AS no_capacity,
           count(*) FILTER (category_no = 8) AS deferred,
           count(*) FILTER (category_no <= 6) AS closable, count(*) AS assigned,
           if(closable = 0, 0, won / closable) AS net_rate, won / assigned AS gross_rate
    FROM (SELECT moment, advisor, category FROM portfolios_by_cutoff
          UNION ALL SELECT 'live', advisor, category FROM live_portfolio)
    JOIN report_categories USING (category)
    GROUP BY moment, ROLLUP (advisor)
)
SELECT moment, advisor,
       if(is_advisor, row_number() OVER (
           PARTITION BY moment, is_advisor ORDER BY net_rate DESC, won DESC, folded(advisor),
           advisor
       ), NULL)::INT AS place,
       * EXCLUDE (moment, advisor, is_advisor),
       if(is_advisor, won * 5 >= assigned, NULL) AS on_target
FROM counts
