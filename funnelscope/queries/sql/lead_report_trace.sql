WITH outcomes AS (
    SELECT lead_id, list(DISTINCT outcome) AS seen FROM intake_rows
    WHERE lead_id IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT lead_id, count(*) AS pairs FROM advisor_leads_live GROUP BY ALL
)
SELECT lead_id, origin,
       CASE WHEN seen IS NULL THEN 'no_intake'
            WHEN origin IS NULL THEN 'intake_' || list_filter(
                ['outside', 'undated', 'lead', 'status'], lambda o: list_contains(seen, o))[1]
            WHEN c.lead_id IS NULL THEN 'no_card'
            WHEN c.ruling_date > DATE '2026-09-29' THEN 'late_ruling'
            WHEN lead_id NOT IN (SELECT lead_id FROM build_history) THEN 'no_movements'
            WHEN ruling_raw IS NULL THEN 'no_ruling'
            WHEN lead_id NOT IN (
                SELECT lead_id FROM lead_statuses
                WHERE status_key IN (SELECT folded(business_status) FROM business_statuses)
            ) THEN 'business_status'
            WHEN lead_id NOT IN (SELECT lead_id FROM candidate_pairs) THEN 'no_advisor'
            WHEN pairs IS NULL THEN 'owner_unmatched'
            ELSE 'reported' END AS verdict,
       coalesce(pairs, 0) AS pairs, category, first_won_ts, s.amount
FROM outcomes
FULL JOIN lead_cards c USING (lead_id)
LEFT JOIN build_cohort USING (lead_id)
LEFT JOIN counted USING (lead_id)
LEFT JOIN lead_state s USING (lead_id)
