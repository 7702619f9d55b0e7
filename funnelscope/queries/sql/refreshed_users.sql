WITH entries AS (
    SELECT fetched_at, page_id, generate_subscripts(items, 1) AS item_no, unnest(items) AS item
    FROM catalog_page_lists
    WHERE entity = 'users'
), pulled AS (
    SELECT json_integer(json_extract(item, 'id')) AS user_id, item ->> 'name' AS user_name
    FROM entries
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY fetched_at DESC, page_id DESC, item_no DESC) = 1
)
SELECT * FROM pulled
UNION ALL
SELECT * FROM crm_users WHERE NOT EXISTS (SELECT 1 FROM pulled)
