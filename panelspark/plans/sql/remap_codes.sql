-- Pilot gender box recoded 1 -> 0 and 2 -> 1 at once.
SELECT DISTINCT sub_id,
       CASE WHEN gender_code = 1 THEN 0 WHEN gender_code = 2 THEN 1 ELSE gender_code END AS gender_code
FROM respondents WHERE export_name = 'BR_PILOT'
