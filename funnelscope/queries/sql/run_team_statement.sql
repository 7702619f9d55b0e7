WITH selected AS (
    SELECT DISTINCT advisor, lead_id
    FROM saved_history_load JOIN advisors ON tags_text LIKE '%' || advisor || '%'
), last_rows AS (
    SELECT file_id, lead_id, count(*) OVER (PARTITION BY file_id, lead_id) AS steps,
           if(category_no = 6 AND regexp_matches(folded(loss_reason),
              'sin capacidad|ley 97|sin nomina/no vigente'), 7, category_no) AS outcome
    FROM saved_history_load JOIN stage_rules ON ruled_stage IS NOT DISTINCT FROM stage
    WHERE event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, lead_id ORDER BY event_ts DESC, row_no DESC) = 1
), assigned_to AS (
    SELECT file_id, lead_id, advisor AS lead_owner
    FROM saved_audit_load JOIN saved_sheets USING (folder)
    WHERE kind = 'owner' AND sheet = 'HISTORIAL' AND row_no = 1
), candidates AS (
    SELECT *, lead_owner IS NULL OR folded(lead_owner) = folded(advisor) AS stays
    FROM last_rows JOIN selected USING (lead_id) LEFT JOIN assigned_to USING (file_id, lead_id)
)
SELECT file_id, advisor, count(*) FILTER (NOT stays) AS ceded,
       sum(if(stays, steps, 0))::BIGINT AS movements,
       count(*) FILTER (stays AND outcome = 1) AS won,
       count(*) FILTER (stays AND outcome <= 6) AS closable, count(*) FILTER (stays) AS assigned,
       if(closable = 0, 0, won / closable) AS net_rate,
       if(assigned = 0, 0, won / assigned) AS gross_rate
FROM candidates
GROUP BY file_id, advisor
