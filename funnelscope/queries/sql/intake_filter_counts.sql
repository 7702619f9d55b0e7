SELECT origin, count(outcome) AS rows_read,
       count(*) FILTER (outcome <> 'status') AS after_status,
       count(*) FILTER (outcome NOT IN ('status', 'lead')) AS after_lead,
       count(*) FILTER (outcome = 'kept') AS after_date,
       count(*) FILTER (outcome NOT IN ('status', 'lead') AND used_fallback) AS fallback_rows,
       count(*) FILTER (outcome = 'undated') AS undated_rows
FROM intake_sources LEFT JOIN intake_rows USING (origin)
GROUP BY origin
