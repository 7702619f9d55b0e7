SELECT * EXCLUDE (fetch_no, is_pulled),
       CASE WHEN lead_id NOT IN (SELECT lead_id FROM crm_leads) THEN 'inserted'
            WHEN is_pulled THEN 'replaced' ELSE 'kept' END AS action
FROM fetched_cards
QUALIFY fetch_no = max(fetch_no) OVER (PARTITION BY lead_id)
