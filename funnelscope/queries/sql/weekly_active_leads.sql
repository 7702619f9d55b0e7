-- The exact figures that approx_active_leads estimates.
SELECT to_funnel_id AS funnel_id, cutoff::DATE AS week_end, count(*) AS event_count,
       count(DISTINCT lead_id) AS active_leads
FROM clean_events JOIN report_moments ON event_ts::DATE BETWEEN as_of::DATE - 6 AND as_of::DATE
WHERE moment <> 'live' AND event_type <> 'entity_tag_added' AND to_funnel_id IS NOT NULL
GROUP BY ALL
