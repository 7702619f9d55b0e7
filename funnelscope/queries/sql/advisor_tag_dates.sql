SELECT lead_id, advisor, max(tagged_ts) AS tagged_ts
FROM (SELECT lead_id, unnest(tags) AS tag FROM latest_fetches)
JOIN tag_advisors USING (tag)
LEFT JOIN advisor_taggings USING (lead_id, advisor)
GROUP BY lead_id, advisor
