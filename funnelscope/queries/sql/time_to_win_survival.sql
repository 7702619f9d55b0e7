WITH ages AS (
    SELECT origin, first_won_ts, floor(date_diff(
               'second', min(event_ts), coalesce(first_won_ts,
                   TIMESTAMP '2026-10-10')) / 86400)::INT AS age_days
    FROM history_leads JOIN lead_movements USING (lead_id)
    GROUP BY lead_id, origin, first_won_ts
), counts AS (
    SELECT origin, age_days,
           (SELECT count(*) FROM ages b WHERE b.origin = a.origin AND b.age_days >= a.age_days)
               AS at_risk,
           count(first_won_ts) AS wins, count(*) - count(first_won_ts) AS censored
    FROM ages a
    WHERE age_days >= 0
    GROUP BY origin, age_days
)
SELECT *, product(1 - wins / at_risk) OVER (PARTITION BY origin ORDER BY age_days) AS not_won_share
FROM counts
