-- Respondents of datasets being cleaned, stamped with the cleaned dataset name.
SELECT DISTINCT r.sub_id, r.export_name || '_clean' AS source_dataset
FROM respondents r JOIN exports e USING (export_name)
WHERE NOT e.excluded_from_cleaning
