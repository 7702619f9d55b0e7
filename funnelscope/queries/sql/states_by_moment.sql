WITH seen AS (
    SELECT moment, as_of, lead_id, max(step) AS step, count(*) AS movements,
           min(event_ts) FILTER (category = 'GANADOS') AS first_won_ts
    FROM classified_movements JOIN report_moments ON event_ts <= cutoff
    GROUP BY ALL
), placed AS (
    SELECT * REPLACE (
               CASE WHEN category = 'LEAD PERDIDO' AND regexp_matches(folded(loss_reason),
                        'sin capacidad|ley 97|sin nomina/no vigente')
                    THEN 'SIN CAPACIDAD' ELSE category END AS category),
           rounded_days(date_diff('second', event_ts, as_of)) AS idle_days
    FROM seen JOIN classified_movements USING (lead_id, step) JOIN lead_cards USING (lead_id)
)
SELECT moment, lead_id, funnel, stage, event_ts AS last_ts, movements, category,
       category = 'GANADOS' AS won, category = 'BIMESTRE' AS deferred, first_won_ts, idle_days,
       format('{} d {} h', floor(hours / 24)::BIGINT, (hours % 24 + 24) % 24) AS idle_label,
       created_ts, mailbox, tags_text, business_status, ruling_date, amount, loss_reason
FROM (SELECT *, round_even(idle_days * 24, 0)::BIGINT AS hours FROM placed)
