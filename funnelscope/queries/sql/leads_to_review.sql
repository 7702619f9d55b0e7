SELECT lead_id, origin, count(*)::INT AS kind_count, string_agg(kind, ', ' ORDER BY kind) AS kinds
FROM anomaly_report JOIN build_cohort USING (lead_id)
GROUP BY lead_id, origin
