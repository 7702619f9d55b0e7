SELECT origin, date_trunc('week', intake_ts)::DATE AS intake_week, age_days, count(*) AS observed,
       count(*) FILTER (first_won_ts::DATE <= intake_ts::DATE + age_days) AS won,
       won / observed AS win_rate
FROM (SELECT origin, intake_ts, first_won_ts FROM history_leads),
     (SELECT range::INT AS age_days FROM range(29))
WHERE intake_ts::DATE + age_days <= DATE '2026-10-09'
GROUP BY origin, intake_week, age_days
