-- Two occupation boxes folded by three-valued OR.
SELECT DISTINCT sub_id,
       CAST((occupation_box_1 = 1) OR (occupation_box_2 = 1) AS DOUBLE) AS occupation_flag
FROM respondents WHERE export_name = 'ZA_AUTO'
