SELECT sale_day, count(*) AS sales, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM (SELECT lead_id, min(event_ts)::DATE AS sale_day FROM named_events
      WHERE category = 'GANADOS' GROUP BY lead_id)
LEFT JOIN lead_cards USING (lead_id)
GROUP BY sale_day
