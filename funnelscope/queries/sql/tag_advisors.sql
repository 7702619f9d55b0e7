-- The advisors that each tag of a card or an event names.
WITH all_tags AS (
    SELECT unnest(tags) AS tag FROM crm_leads UNION SELECT unnest(added_tags) FROM typed_events
), contained AS (
    SELECT tag, advisor, advisor_no, name
    FROM (SELECT tag, folded(tag) AS tag_key FROM all_tags)
    JOIN (SELECT *, folded(advisor) AS name FROM advisors) ON contains(tag_key, name)
)
SELECT * FROM contained a
WHERE NOT EXISTS (
    SELECT 1 FROM contained b WHERE b.tag = a.tag AND b.advisor <> a.advisor
               AND contains(b.name, a.name)
)
