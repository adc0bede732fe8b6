-- The pilot's respondents with the columns of a second file; its job codes 1 and 2 become 0 and 1.
SELECT r.sub_id, p.profile_id, p.sex_code, p.religion, p.household_adults,
       CASE job_student WHEN 1 THEN 0 WHEN 2 THEN 1 ELSE job_student END AS job_student,
       CASE job_grantholder WHEN 1 THEN 0 WHEN 2 THEN 1 ELSE job_grantholder END AS job_grantholder,
       CASE job_worker WHEN 1 THEN 0 WHEN 2 THEN 1 ELSE job_worker END AS job_worker,
       CASE job_jobless WHEN 1 THEN 0 WHEN 2 THEN 1 ELSE job_jobless END AS job_jobless,
       CASE job_retired WHEN 1 THEN 0 WHEN 2 THEN 1 ELSE job_retired END AS job_retired,
       COLUMNS('lps_pilot_.*')
FROM (SELECT DISTINCT sub_id, try_cast(trim(raw_id, E' \t\r\n') AS BIGINT) + 11100000 AS key FROM respondents WHERE export_name = 'BR_PILOT') r
LEFT JOIN pilot_profiles p ON p.profile_id = r.key
