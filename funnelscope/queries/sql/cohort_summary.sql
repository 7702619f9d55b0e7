SELECT coalesce(origin, 'TOTAL') AS origin, count(*) AS leads,
       min(intake_ts)::DATE AS first_day, max(intake_ts)::DATE AS last_day,
       count(steps) AS history_leads, coalesce(sum(steps), 0)::BIGINT AS movements,
       count(pairs) AS reported_leads
FROM build_cohort
LEFT JOIN (SELECT lead_id, count(*) AS steps FROM build_history GROUP BY lead_id) USING (lead_id)
LEFT JOIN (SELECT lead_id, count(*) AS pairs FROM advisor_leads_live GROUP BY lead_id)
    USING (lead_id)
GROUP BY ROLLUP (origin)
HAVING count(*) > 0
