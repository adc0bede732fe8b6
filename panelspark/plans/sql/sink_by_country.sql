-- Per export with a country: rows written and respondent columns holding a value in one of them.
WITH r AS (
    SELECT r.* FROM respondents r JOIN exports e USING (export_name)
    WHERE coalesce(lower(r.ref) <> 'test', true) AND coalesce(lower(r.name) <> 'test', true)
          AND (NOT e.filter_unsubmitted OR r.lastpage <> -1)
),
filled AS (
    SELECT export_name, name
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
                   FROM r GROUP BY export_name)
          ON COLUMNS(* EXCLUDE (export_name)) INTO NAME name VALUE n)
    WHERE n > 0
)
SELECT country_token AS country, export_name AS dataset,
       (SELECT count(DISTINCT sub_id) FROM r WHERE r.export_name = e.export_name) AS n_rows,
       (SELECT count(*) FROM filled f WHERE f.export_name = e.export_name) AS n_columns
FROM exports e WHERE country_token IS NOT NULL
