SELECT cutoff::DATE AS snapshot_day, coalesce(stage_label, '(sin etapa)') AS stage_label,
       count(*) AS leads, count(*) FILTER (date_diff('second', event_ts, cutoff) > 604800)
           AS stalled
FROM classified_movements
JOIN report_moments ON event_ts <= cutoff AND (next_ts IS NULL OR next_ts > cutoff)
WHERE moment <> 'live'
GROUP BY ALL
