SELECT DISTINCT event_id, lead_id, event_no, event_ts AS tagged_ts, advisor, advisor_no
FROM (SELECT *, unnest(added_tags) AS tag FROM clean_events) JOIN tag_advisors USING (tag)
