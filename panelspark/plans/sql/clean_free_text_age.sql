-- Whole years from typed ages, reading four-digit birth years and the word 'god'.
WITH r AS (
    SELECT DISTINCT r.sub_id, r.age_text, e.submission_year AS y
    FROM respondents r LEFT JOIN exports e USING (export_name)
),
p AS (
    SELECT *, coalesce(list_filter(string_split(age_text, '/'), lambda x: contains(lower(x), 'god'))[1],
                       string_split(age_text, '/')[1]) AS part
    FROM r
),
d AS (SELECT *, regexp_extract(part, '([0-9]+)', 1) AS run FROM p),
n AS (SELECT *, CASE WHEN run <> '' THEN TRY_CAST(run AS BIGINT) END AS num FROM d),
a AS (SELECT *, CASE WHEN length(run) = 4 AND num BETWEEN 1900 AND y THEN y - num ELSE num END AS a FROM n)
SELECT sub_id, age_text, CAST(CASE WHEN a BETWEEN 10 AND 100 THEN a END AS INTEGER) AS age FROM a
