-- Linkage keys held by more than one respondent within a US export.
WITH r AS (
    SELECT DISTINCT r.sub_id, r.export_name, r.id_code_1, r.id_code_2, r.id_code_3, r.age_text, e.submission_year AS y
    FROM respondents r JOIN exports e USING (export_name)
    WHERE r.export_name IN ('US_871402', 'US_305117')
),
p AS (
    SELECT *, coalesce(list_filter(string_split(age_text, '/'), lambda x: contains(lower(x), 'god'))[1],
                       string_split(age_text, '/')[1]) AS part
    FROM r
),
d AS (SELECT *, regexp_extract(part, '([0-9]+)', 1) AS run FROM p),
n AS (SELECT *, CASE WHEN run <> '' THEN TRY_CAST(run AS BIGINT) END AS num FROM d),
a AS (SELECT *, CASE WHEN length(run) = 4 AND num BETWEEN 1900 AND y THEN y - num ELSE num END AS a0 FROM n),
k AS (
    SELECT sub_id, export_name,
           nullif(upper(trim(id_code_1, ' ' || chr(9) || chr(13) || chr(10))), '') || '_' ||
           nullif(upper(trim(id_code_2, ' ' || chr(9) || chr(13) || chr(10))), '') || '_' ||
           nullif(upper(trim(id_code_3, ' ' || chr(9) || chr(13) || chr(10))), '') || '_' ||
           CAST(CASE WHEN a0 BETWEEN 10 AND 100 THEN a0 END AS VARCHAR) AS match_key
    FROM a
)
SELECT export_name, match_key, CAST(count(DISTINCT sub_id) AS BIGINT) AS n
FROM k WHERE match_key IS NOT NULL
GROUP BY export_name, match_key
HAVING count(DISTINCT sub_id) > 1
