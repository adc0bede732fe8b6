-- Answer rows outside their item's allowed range, with the reason, repeats included.
WITH a AS (
    SELECT *,
           CASE WHEN export_name = 'BR_PILOT' AND starts_with(item, 'FTOS') THEN 5
                WHEN starts_with(item, 'DASS21') THEN 4
                WHEN starts_with(item, 'CAAS') OR starts_with(item, 'LS_BRS') OR starts_with(item, 'GRIT')
                     OR starts_with(item, 'IPIP') OR starts_with(item, 'IT_') OR starts_with(item, 'DMF')
                     OR starts_with(item, 'ESS') OR starts_with(item, 'LoTeDGI') THEN 5
                ELSE 7 END AS top,
           TRY_CAST(regexp_extract(trim(value_label), '^A?([0-9]+)(\.0)?$', 1) AS BIGINT) AS label_n
    FROM answers
    WHERE NOT (ends_with(item, '_x') OR ends_with(item, '_X') OR contains(item, 'goal'))
)
SELECT sub_id, export_name, item, value, value_label,
       CASE WHEN value IS NOT NULL THEN 'out_of_range' ELSE 'bad_text' END AS reason
FROM a
WHERE (value IS NOT NULL AND NOT (value = floor(value) AND value BETWEEN 1 AND top))
   OR (value IS NULL AND value_label IS NOT NULL AND value_label <> ''
       AND NOT coalesce(label_n BETWEEN 1 AND top, false))
