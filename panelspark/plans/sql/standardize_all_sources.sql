-- Single-country sources, standardised with the steps of their own files.
WITH once AS (SELECT DISTINCT r.*, e.country_token, e.id_prefix, e.id_offset, e.file_format, e.filter_unsubmitted
              FROM respondents r JOIN exports e USING (export_name) WHERE e.country_token IS NOT NULL),
cur AS (
    SELECT sub_id, count(*) AS n FROM (
        SELECT * FROM answers WHERE export_name = 'SK_AUTO'
        QUALIFY row_number() OVER (PARTITION BY sub_id, item ORDER BY answered_at DESC, value DESC NULLS LAST, value_label DESC NULLS LAST) = 1)
    WHERE (value IS NOT NULL OR value_label <> '') AND regexp_matches(item, '^(FTOS_(FTOS)?|LPS_(LPS)?)[0-9]+$') GROUP BY sub_id
),
best AS (
    SELECT sub_id FROM once LEFT JOIN cur USING (sub_id) WHERE export_name = 'SK_AUTO'
    QUALIFY row_number() OVER (PARTITION BY trim(raw_id, E' \t\r\n') ORDER BY coalesce(status = 'complete', false) DESC, coalesce(n, 0) DESC,
                               duration_secs DESC NULLS LAST, recorded_date DESC NULLS LAST, sub_id) = 1
),
numbered AS (
    SELECT *, trim(raw_id, E' \t\r\n') AS raw, row_number() OVER (PARTITION BY export_name ORDER BY sub_id) AS n FROM once
)
SELECT sub_id, export_name AS dataset, country_token AS country,
       id_prefix || CASE WHEN export_name IN ('IL_AR_AUTO', 'RS_AUTO') THEN CAST(n + 100 AS VARCHAR)
                         WHEN file_format = 'xlsx' THEN CAST(n AS VARCHAR)
                         WHEN regexp_full_match(raw, '[0-9]+') THEN CAST(CAST(raw AS BIGINT) + id_offset AS VARCHAR)
                         ELSE raw END AS respondent_id,
       CASE WHEN export_name NOT IN ('NL_AUTO', 'SK_AUTO') THEN education_code END AS education,
       CASE WHEN export_name = 'NL_AUTO' THEN education_code END AS education_nl,
       CASE WHEN export_name = 'SK_AUTO' THEN education_code END AS education_sk,
       CASE export_name
           WHEN 'ZA_AUTO' THEN CASE WHEN occupation_box_1 = 1 OR occupation_box_2 = 1 THEN 1.0
                                    WHEN occupation_box_1 = 0 AND occupation_box_2 = 0 THEN 0.0 END
           WHEN 'IL_AR_AUTO' THEN CASE WHEN occupation_worker = 1 THEN 1.0 ELSE 0.0 END
           WHEN 'NL_AUTO' THEN coalesce(occupation_worker, 0.0)
           WHEN 'RU_AUTO_1' THEN coalesce(occupation_worker, 0.0)
           ELSE occupation_worker END AS occupation_worker,
       CASE export_name
           WHEN 'IL_AR_AUTO' THEN CASE WHEN occupation_student = 1 THEN 1.0 ELSE 0.0 END
           WHEN 'NL_AUTO' THEN coalesce(occupation_student, 0.0)
           WHEN 'RU_AUTO_1' THEN coalesce(occupation_student, 0.0)
           ELSE occupation_student END AS occupation_student
FROM numbered
WHERE coalesce(lower(ref) <> 'test', true) AND coalesce(lower(name) <> 'test', true)
      AND (NOT filter_unsubmitted OR lastpage <> -1)
      AND (export_name <> 'SK_AUTO' OR sub_id IN (SELECT sub_id FROM best))
