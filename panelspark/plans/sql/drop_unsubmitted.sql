-- Submitted questionnaires, where the export filters unsubmitted ones.
SELECT DISTINCT r.sub_id, r.export_name, r.lastpage
FROM respondents r JOIN exports e USING (export_name)
WHERE NOT e.filter_unsubmitted OR (r.lastpage IS NOT NULL AND r.lastpage <> -1)
