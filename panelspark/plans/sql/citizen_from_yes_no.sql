-- Citizenship from a yes/no answer in many languages (second-stage exports).
SELECT DISTINCT r.sub_id,
       CAST(CASE WHEN r.citizen_answer IS NULL THEN NULL
                 WHEN regexp_matches(trim(r.citizen_answer, ' ' || chr(9) || chr(13) || chr(10)),
                                     '(?i)^(yes|sim|si|da|да|ta|ja)') THEN 1 ELSE 0 END AS INTEGER) AS citizen
FROM respondents r JOIN exports e USING (export_name)
WHERE e.stage NOT IN ('pilot', 'first')
