-- Gender and education codes decoded to their label text per export.
WITH r AS (SELECT DISTINCT sub_id, export_name, gender_code, education_code FROM respondents),
g AS (SELECT export_name, code, min(label) AS label FROM codebook WHERE column_name = 'gender_code' GROUP BY ALL),
ed AS (SELECT export_name, code, min(label) AS label FROM codebook WHERE column_name = 'education_code' GROUP BY ALL)
SELECT r.sub_id,
       CASE WHEN r.gender_code IS NULL THEN NULL
            ELSE coalesce(g.label, CASE WHEN r.gender_code = floor(r.gender_code)
                                        THEN CAST(CAST(r.gender_code AS BIGINT) AS VARCHAR)
                                        ELSE CAST(r.gender_code AS VARCHAR) END) END AS gender_text,
       CASE WHEN r.education_code IS NULL THEN NULL
            ELSE coalesce(ed.label, CASE WHEN r.education_code = floor(r.education_code)
                                         THEN CAST(CAST(r.education_code AS BIGINT) AS VARCHAR)
                                         ELSE CAST(r.education_code AS VARCHAR) END) END AS education_text
FROM r
LEFT JOIN g ON g.export_name = r.export_name AND g.code = r.gender_code
LEFT JOIN ed ON ed.export_name = r.export_name AND ed.code = r.education_code
