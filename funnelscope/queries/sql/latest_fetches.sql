SELECT * FROM crm_leads
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY fetched_at DESC) = 1
