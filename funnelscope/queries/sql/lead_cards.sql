SELECT * EXCLUDE (fetched_at, fetch_no, is_pulled)
FROM fetched_cards
WHERE NOT is_pulled
QUALIFY fetch_no = max(fetch_no) OVER (PARTITION BY lead_id)
