SELECT * EXCLUDE (fetch_no, page_id, item_no) FROM all_fetches
QUALIFY fetch_no = max(fetch_no) OVER (PARTITION BY lead_id)
