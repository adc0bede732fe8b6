-- Gender and origin as merged-table text, with missing codes printed as digits.
WITH r AS (SELECT DISTINCT sub_id, export_name, gender_code, origin FROM respondents),
g AS (SELECT export_name, code, min(label) AS label FROM codebook WHERE column_name = 'gender_code' GROUP BY ALL)
SELECT r.sub_id,
       CASE WHEN r.gender_code IS NULL THEN '999'
            WHEN r.gender_code IN (990, 991, 999) THEN CAST(CAST(r.gender_code AS BIGINT) AS VARCHAR)
            ELSE coalesce(g.label, CASE WHEN r.gender_code = floor(r.gender_code)
                                        THEN CAST(CAST(r.gender_code AS BIGINT) AS VARCHAR)
                                        ELSE CAST(r.gender_code AS VARCHAR) END) END AS gender,
       CASE WHEN r.origin IS NULL OR r.origin = '' THEN '999' ELSE r.origin END AS origin
FROM r LEFT JOIN g ON g.export_name = r.export_name AND g.code = r.gender_code
