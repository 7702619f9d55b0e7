WITH carded AS (
    SELECT *, coalesce(ruling_date > DATE '2026-09-29', false) AS is_late,
           folded(ruling_raw) = '' AS no_ruling, folded(business_status) = '' AS no_status
    FROM build_cohort JOIN lead_cards USING (lead_id)
), kept AS (
    SELECT * FROM carded WHERE NOT is_late
)
SELECT lead_id, 'varias_asesores' AS kind, owner,
       criterion FROM kept JOIN lead_owner USING (lead_id)
UNION ALL BY NAME
SELECT lead_id, 'dictamen_posterior' AS kind, ruling_date FROM carded WHERE is_late
UNION ALL BY NAME
SELECT lead_id, 'dictamen_sin_estatus' AS kind FROM kept WHERE no_status AND NOT no_ruling
UNION ALL BY NAME
SELECT lead_id, 'sin_fecha_dictamen' AS kind FROM kept WHERE no_ruling
UNION ALL BY NAME
SELECT lead_id, 'sin_estatus' AS kind FROM kept WHERE no_status
UNION ALL BY NAME
SELECT lead_id, 'sin_asesor' AS kind FROM kept ANTI JOIN advisor_tag_dates USING (lead_id)
UNION ALL BY NAME
SELECT lead_id, 'no_encontrados' AS kind FROM build_cohort ANTI JOIN carded USING (lead_id)
