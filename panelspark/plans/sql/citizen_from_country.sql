-- Citizenship of pilot and first-stage respondents from their decoded nationality.
WITH r AS (
    SELECT DISTINCT r.sub_id, r.export_name, r.nationality_code, e.country_token
    FROM respondents r JOIN exports e USING (export_name)
    WHERE e.stage IN ('pilot', 'first')
),
n AS (SELECT export_name, code, min(label) AS label FROM codebook WHERE column_name = 'nationality_code' GROUP BY ALL),
t AS (
    SELECT r.sub_id,
           CASE WHEN r.nationality_code IS NULL THEN '999'
                ELSE coalesce(n.label, CASE WHEN r.nationality_code = floor(r.nationality_code)
                                            THEN CAST(CAST(r.nationality_code AS BIGINT) AS VARCHAR)
                                            ELSE CAST(r.nationality_code AS VARCHAR) END) END AS nationality_text,
           CASE r.country_token WHEN 'US' THEN 'united states|usa|estados unidos' WHEN 'BR' THEN 'bra[sz]il' END AS pattern
    FROM r LEFT JOIN n ON n.export_name = r.export_name AND n.code = r.nationality_code
)
SELECT sub_id, nationality_text,
       CAST(CASE WHEN nationality_text = '999' OR pattern IS NULL THEN NULL
                 WHEN regexp_matches(nationality_text, pattern, 'i') THEN 1 ELSE 0 END AS INTEGER) AS citizen
FROM t
