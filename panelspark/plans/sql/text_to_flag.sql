-- 1 when anything was written in the other-occupation field.
SELECT DISTINCT sub_id, CAST(CASE WHEN length(occupation_other) > 0 THEN 1 ELSE 0 END AS INTEGER) AS occupation_other_flag
FROM respondents
