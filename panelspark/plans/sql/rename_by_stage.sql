-- Name of the gender question by survey stage.
SELECT DISTINCT r.sub_id, r.export_name,
       CASE WHEN e.stage IN ('pilot', 'first') THEN 'Gender_v1' ELSE 'Gender_v2' END AS gender_column,
       r.gender_code
FROM respondents r LEFT JOIN exports e USING (export_name)
