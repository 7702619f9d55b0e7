WITH picked AS (
    SELECT fetch_no,
           max(field_value) FILTER (field = 'estatus de negocio') AS business_status,
           max(field_value) FILTER (field = 'fecha dictamen') AS ruling_raw,
           max(field_value) FILTER (field = 'monto otorgado') AS amount_raw,
           max(field_value) FILTER (field = 'motivo lead perdido') AS loss_reason
    FROM fetched_fields
    GROUP BY fetch_no
)
SELECT lead_id, local_time(nullif(created_at, 0)) AS created_ts, pipeline_id AS funnel_id,
       status_id,
       user_name AS mailbox,
       nullif(array_to_string(list_filter(tags, lambda tag: tag <> ''), ', '), '') AS tags_text,
       business_status, ruling_raw, written_time(ruling_raw)::DATE AS ruling_date,
       amount_raw, money(amount_raw) AS amount, loss_reason,
       fetched_at, fetch_no, page_id IS NOT NULL AS is_pulled
FROM all_fetches
LEFT JOIN picked USING (fetch_no)
LEFT JOIN crm_users ON user_id = responsible_user_id
