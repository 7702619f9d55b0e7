WITH classified AS (
    SELECT * FROM saved_history_load JOIN stage_rules ON ruled_stage IS NOT DISTINCT FROM stage
), per_lead AS (
    SELECT file_id, lead_id, count(event_ts) AS movements,
           last(row_no ORDER BY event_ts, row_no) FILTER (event_ts IS NOT NULL) AS row_no,
           min(event_ts) FILTER (category_no = 1) AS first_won_ts,
           last(tags_text ORDER BY row_no) FILTER (tags_text IS NOT NULL) AS last_tags,
           first(business_status ORDER BY row_no) FILTER (business_status IS NOT NULL)
               AS first_status
    FROM classified
    GROUP BY file_id, lead_id
), found AS (
    SELECT DISTINCT file_id, lead_id, advisor
    FROM classified
    JOIN advisors ON contains(lower(strip_accents(tags_text)), lower(strip_accents(advisor)))
)
SELECT file_id, advisor, lead_id, movements, funnel, stage, event_ts AS last_ts,
       if(category_no = 6 AND regexp_matches(folded(loss_reason),
              'sin capacidad|ley 97|sin nomina/no vigente'), 'SIN CAPACIDAD', c.category)
                  AS category,
       first_won_ts, rounded_days(date_diff('second', event_ts, TIMESTAMP '2026-07-01'))
           AS idle_days,
       last_tags AS tags_text, first_status AS business_status
FROM per_lead JOIN classified c USING (file_id, lead_id, row_no) JOIN found USING (file_id, lead_id)
