-- Gender outside {1,2,3} and education 999 become null.
SELECT DISTINCT sub_id,
       CASE WHEN gender_code IN (1, 2, 3) THEN gender_code END AS gender_code,
       CASE WHEN education_code = 999 THEN NULL ELSE education_code END AS education_code
FROM respondents
