-- Free-text fields trimmed of ordinary whitespace, with empty and NA markers as null.
SELECT DISTINCT sub_id,
       CASE WHEN trim(occupation_other, ' ' || chr(9) || chr(13) || chr(10)) IN ('', 'NA', '<NA>') THEN NULL
            ELSE trim(occupation_other, ' ' || chr(9) || chr(13) || chr(10)) END AS occupation_other,
       CASE WHEN trim(origin, ' ' || chr(9) || chr(13) || chr(10)) IN ('', 'NA', '<NA>') THEN NULL
            ELSE trim(origin, ' ' || chr(9) || chr(13) || chr(10)) END AS origin,
       CASE WHEN trim(caste, ' ' || chr(9) || chr(13) || chr(10)) IN ('', 'NA', '<NA>') THEN NULL
            ELSE trim(caste, ' ' || chr(9) || chr(13) || chr(10)) END AS caste
FROM respondents
