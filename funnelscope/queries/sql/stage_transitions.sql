SELECT from_label, to_label, count(*) AS transitions, count(DISTINCT lead_id) AS leads,
       count(*) / sum(count(*)) OVER (PARTITION BY from_label) AS share,
       avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 9 + 9) // 10] AS p90_seconds
FROM stage_stays
GROUP BY from_label, to_label
