SELECT lead_id, responsible_user_id AS user_id, pulled.user_name AS mailbox,
       stored.user_name AS old_mailbox, pulled.user_name IS DISTINCT FROM stored.user_name AS changed
FROM refreshed_cards
LEFT JOIN refreshed_users pulled ON pulled.user_id = responsible_user_id
LEFT JOIN crm_users stored ON stored.user_id = responsible_user_id
