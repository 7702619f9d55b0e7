SELECT moment, advisor, lead_id, origin, category
FROM candidate_pairs p JOIN states_by_moment s USING (lead_id)
WHERE moment <> 'live' AND (
    lead_id NOT IN (SELECT lead_id FROM advisor_tag_dates)
    OR (moment, lead_id, folded(advisor)) IN (SELECT (moment, lead_id, folded(owner))
        FROM owners_by_moment)
)
