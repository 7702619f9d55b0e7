SELECT * FROM (
    SELECT lead_id, advisor,
           (lead_id, advisor) IN (SELECT (lead_id, advisor) FROM advisor_tag_dates) AS by_audit,
           contains(tags_text, advisor) AS by_report,
           contains(lower(strip_accents(tags_text)), lower(strip_accents(advisor))) AS by_search
    FROM lead_cards, advisors
)
WHERE by_audit::INT + by_report::INT + by_search::INT IN (1, 2)
