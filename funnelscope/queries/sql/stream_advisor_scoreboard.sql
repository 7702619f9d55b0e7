WITH standing AS (
    SELECT advisor, if(category_no = 6 AND regexp_matches(folded(loss_reason),
                           'sin capacidad|ley 97|sin nomina/no vigente'), 7, category_no)
                               AS category_no
    FROM advisor_tag_dates
    JOIN lead_cards USING (lead_id)
    JOIN named_places ON place = [funnel_id, status_id]
    JOIN stage_rules ON ruled_stage IS NOT DISTINCT FROM stage
)
SELECT advisor, count(*) FILTER (category_no = 1) AS won,
       count(*) FILTER (category_no <= 6) AS closable,
       count(*) AS assigned, if(closable = 0, 0, won / closable) AS net_rate,
       won / assigned AS gross_rate
FROM standing
GROUP BY advisor
