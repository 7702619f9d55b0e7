WITH candidates AS (
    SELECT moment, lead_id, advisor, advisor_no,
           folded(mailbox) <> '' AND contains(folded(advisor), folded(mailbox)) AS has_mailbox,
           coalesce(tagged_ts = max(tagged_ts) OVER (PARTITION BY moment, lead_id), false)
               AS is_latest
    FROM advisor_tag_dates
    JOIN advisors USING (advisor)
    JOIN lead_cards USING (lead_id)
    JOIN report_moments ON tagged_ts IS NULL OR tagged_ts <= cutoff
), judged AS (
    SELECT *, CASE WHEN count(*) OVER per_lead = 1 THEN 'único'
                   WHEN count_if(has_mailbox) OVER per_lead = 1 THEN 'buzón'
                   WHEN count_if(is_latest) OVER per_lead = 1 THEN 'etiqueta más reciente'
                   ELSE 'empate' END AS criterion
    FROM candidates
    WINDOW per_lead AS (PARTITION BY moment, lead_id)
)
SELECT moment, lead_id, advisor AS owner, advisor_no, criterion
FROM judged
WHERE CASE criterion WHEN 'buzón' THEN has_mailbox WHEN 'etiqueta más reciente' THEN is_latest
    ELSE true END
