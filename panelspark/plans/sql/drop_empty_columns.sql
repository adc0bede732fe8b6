-- Per export, every respondent column and every question with whether any row holds a value.
WITH resp AS (
    SELECT export_name, name AS column_name, n AS n_values
    FROM (UNPIVOT (SELECT export_name,
                          count(raw_id) AS raw_id, count(startlanguage) AS startlanguage, count(ref) AS ref,
                          count(name) AS name, count(lastpage) AS lastpage, count(startdate) AS startdate,
                          count(submitdate) AS submitdate, count(status) AS status,
                          count(duration_secs) AS duration_secs, count(recorded_date) AS recorded_date,
                          count(age_text) AS age_text, count(gender_code) AS gender_code,
                          count(nationality_code) AS nationality_code, count(origin) AS origin,
                          count(education_code) AS education_code, count(occupation_other) AS occupation_other,
                          count(occupation_worker) AS occupation_worker,
                          count(occupation_student) AS occupation_student,
                          count(occupation_box_1) AS occupation_box_1, count(occupation_box_2) AS occupation_box_2,
                          count(caste) AS caste, count(sh1) AS sh1, count(citizen_answer) AS citizen_answer,
                          count(id_code_1) AS id_code_1, count(id_code_2) AS id_code_2, count(id_code_3) AS id_code_3
                   FROM respondents GROUP BY export_name)
          ON COLUMNS(* EXCLUDE (export_name)) INTO NAME name VALUE n)
),
items AS (
    SELECT export_name, item AS column_name,
           count(*) FILTER (WHERE value IS NOT NULL OR value_label IS NOT NULL) AS n_values
    FROM answers GROUP BY export_name, item
)
SELECT export_name AS dataset, column_name, n_values > 0 AS collected, CAST(n_values AS BIGINT) AS n_values
FROM (SELECT * FROM resp UNION ALL SELECT * FROM items)
