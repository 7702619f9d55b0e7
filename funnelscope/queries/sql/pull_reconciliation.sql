WITH pulled AS (
    SELECT lead_id, event_id, event_ts AS pulled_ts
    FROM event_page_ingest
    WHERE event_type IN ('lead_added', 'lead_status_changed', 'entity_tag_added')
      AND lead_id IS NOT NULL AND event_ts IS NOT NULL
), carded AS (
    SELECT lead_id FROM all_fetches WHERE page_id IS NOT NULL
), compared AS (
    SELECT lead_id, event_no, pulled_ts FROM clean_events FULL JOIN pulled USING (lead_id, event_id)
), counted AS (
    SELECT lead_id, lead_id IN (SELECT lead_id FROM carded) AS has_card,
           count(event_no) FILTER (pulled_ts IS NOT NULL) AS matched,
           count(event_no) FILTER (pulled_ts IS NULL) AS missing,
           count(*) FILTER (event_no IS NULL AND pulled_ts < TIMESTAMP '2026-10-10') AS recovered,
           count(*) FILTER (event_no IS NULL AND pulled_ts >= TIMESTAMP '2026-10-10') AS fresh
    FROM (SELECT lead_id FROM pulled UNION SELECT lead_id FROM carded)
    LEFT JOIN compared USING (lead_id)
    GROUP BY lead_id
)
SELECT *, CASE WHEN missing > 0 OR NOT has_card THEN
           (row_number() OVER (PARTITION BY missing > 0 OR NOT has_card ORDER BY lead_id) + 9) // 10
       END AS request_no
FROM counted
