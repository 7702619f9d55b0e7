WITH watched AS (
    SELECT *, row(funnel_id, status_id, mailbox, business_status, amount, tags_text) AS card
    FROM fetched_cards
    WHERE NOT is_pulled
), starts AS (
    SELECT * FROM watched
    WINDOW by_time AS (PARTITION BY lead_id ORDER BY fetched_at)
    QUALIFY row_number() OVER by_time = 1 OR lag(card) OVER by_time IS DISTINCT FROM card
)
SELECT lead_id, (row_number() OVER by_time)::INT AS version_no, fetched_at AS valid_from,
       lead(fetched_at) OVER by_time AS valid_to,
       funnel_id, status_id, mailbox, business_status, amount, tags_text
FROM starts
WINDOW by_time AS (PARTITION BY lead_id ORDER BY fetched_at)
