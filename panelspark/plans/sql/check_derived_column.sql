-- Exports whose derived citizenship is null for every respondent, with the reason.
WITH r AS (
    SELECT DISTINCT r.sub_id, r.export_name, r.nationality_code, r.citizen_answer, e.country_token, e.stage
    FROM respondents r JOIN exports e USING (export_name)
),
n AS (SELECT export_name, code, min(label) AS label FROM codebook WHERE column_name = 'nationality_code' GROUP BY ALL),
t AS (
    SELECT r.*,
           CASE WHEN r.nationality_code IS NULL THEN '999'
                ELSE coalesce(n.label, CASE WHEN r.nationality_code = floor(r.nationality_code)
                                            THEN CAST(CAST(r.nationality_code AS BIGINT) AS VARCHAR)
                                            ELSE CAST(r.nationality_code AS VARCHAR) END) END AS nationality_text,
           CASE r.country_token WHEN 'US' THEN 'united states|usa|estados unidos' WHEN 'BR' THEN 'bra[sz]il' END AS pattern
    FROM r LEFT JOIN n ON n.export_name = r.export_name AND n.code = r.nationality_code
),
c AS (
    SELECT sub_id, export_name, stage IN ('pilot', 'first') AND pattern IS NULL AS no_pattern,
           CASE WHEN stage IN ('pilot', 'first') THEN
                     CASE WHEN nationality_text = '999' OR pattern IS NULL THEN NULL
                          WHEN regexp_matches(nationality_text, pattern, 'i') THEN 1 ELSE 0 END
                ELSE CASE WHEN citizen_answer IS NULL THEN NULL
                          WHEN regexp_matches(trim(citizen_answer, ' ' || chr(9) || chr(13) || chr(10)),
                                              '(?i)^(yes|sim|si|da|да|ta|ja)') THEN 1 ELSE 0 END END AS citizen
    FROM t
)
SELECT export_name AS dataset, CASE WHEN bool_or(no_pattern) THEN 'no_pattern' ELSE 'all_null' END AS reason,
       CAST(count(DISTINCT sub_id) AS BIGINT) AS n_rows
FROM c GROUP BY export_name
HAVING count(citizen) = 0 AND count(DISTINCT sub_id) > 0
