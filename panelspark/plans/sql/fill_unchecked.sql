-- Unticked boxes as 0 and empty other-occupation text as ''.
SELECT DISTINCT sub_id, coalesce(occupation_worker, 0) AS occupation_worker,
       coalesce(occupation_student, 0) AS occupation_student, coalesce(occupation_other, '') AS occupation_other
FROM respondents
