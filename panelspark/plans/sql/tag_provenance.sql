-- Wave and printed-form flag per respondent.
SELECT DISTINCT r.sub_id, r.export_name AS dataset, e.stage AS strategy,
       CAST(CASE WHEN e.file_format = 'xlsx' THEN 1 ELSE 0 END AS INTEGER) AS printed
FROM respondents r LEFT JOIN exports e USING (export_name)
