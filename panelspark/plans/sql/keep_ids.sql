-- Respondents whose normalised id is in the example allow-list.
SELECT DISTINCT sub_id, raw_id_normalized FROM (
    SELECT sub_id, CASE WHEN trim(raw_id, ' ' || chr(9) || chr(13) || chr(10)) IN ('', 'NA', '<NA>') THEN NULL
                        ELSE trim(raw_id, ' ' || chr(9) || chr(13) || chr(10)) END AS raw_id_normalized
    FROM respondents
) WHERE raw_id_normalized IN ('1', '2', '3', '5', '8', '13', '21', '34', '55', '89', '144', '233', '377', '610', '987')
