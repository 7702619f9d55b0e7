WITH moves AS (
    SELECT *, CASE WHEN prev_funnel <> '' AND prev_funnel IS DISTINCT FROM funnel
              THEN prev_funnel || ' → ' || coalesce(funnel, '(sin embudo)')
                   || strftime(event_ts, ' (%d/%m/%Y %H:%M)') END AS change
    FROM lead_movements
)
SELECT lead_id, last(funnel ORDER BY step) FILTER (funnel IS NOT NULL) AS current_funnel,
       count(change) AS changes, string_agg(change, '; ' ORDER BY step) AS changes_text
FROM moves
GROUP BY lead_id
