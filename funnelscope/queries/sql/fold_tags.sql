WITH uses AS (
    SELECT DISTINCT lead_id, tag, folded(tag) AS tag_key
    FROM (SELECT lead_id, unnest(tags) AS tag FROM latest_fetches)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS carriers FROM uses WHERE tag_key <> ''
)
SELECT tag_key, count(DISTINCT lead_id) AS leads, count(DISTINCT tag) AS spellings,
       first(tag ORDER BY carriers DESC, tag) AS usual_spelling
FROM counted
GROUP BY tag_key
