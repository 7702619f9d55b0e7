WITH per_second AS (
    SELECT * FROM advisor_taggings
    QUALIFY row_number() OVER (PARTITION BY lead_id, tagged_ts ORDER BY event_no DESC,
        advisor_no) = 1
)
SELECT m.lead_id, step, event_ts, stage, advisor, tagged_ts
FROM lead_movements m ASOF LEFT JOIN per_second t ON m.lead_id = t.lead_id AND event_ts >= tagged_ts
