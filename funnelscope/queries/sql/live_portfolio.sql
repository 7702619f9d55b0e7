SELECT * FROM advisor_leads_live JOIN lead_state USING (lead_id)
