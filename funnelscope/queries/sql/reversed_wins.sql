WITH runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY lead_id ORDER BY step) AS run
    FROM classified_movements
    WHERE category = 'GANADOS'
), spells AS (
    SELECT lead_id, date_diff('second', min(event_ts), max(next_ts)) AS seconds,
           max(step) + 1 AS after
    FROM runs
    GROUP BY lead_id, run
), per_lead AS (
    SELECT lead_id, count(*) AS won_spells, sum(seconds)::BIGINT AS seconds_won, max(after) AS step
    FROM spells
    GROUP BY lead_id
)
SELECT lead_id, first_won_ts, category, amount, won_spells, event_ts AS reversed_ts,
       m.stage AS reversed_to, seconds_won
FROM per_lead JOIN lead_movements m USING (lead_id, step) JOIN lead_state USING (lead_id)
WHERE NOT won
