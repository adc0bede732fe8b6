-- Chinese-cohort respondents of the first multi-country export who answered items their version never showed.
WITH cur AS (
    SELECT sub_id, export_name, item, value, value_label
    FROM (
        SELECT d.*,
               row_number() OVER (PARTITION BY sub_id, item
                                  ORDER BY answered_at DESC, value DESC NULLS LAST,
                                           value_label DESC NULLS LAST, export_name DESC) AS rn
        FROM (SELECT DISTINCT sub_id, export_name, item, value, value_label, answered_at FROM answers WHERE export_name = 'INTL_410532') d
    ) WHERE rn = 1
),
hits AS (
    SELECT DISTINCT sub_id FROM cur
    WHERE item IN ('GRIT_1', 'GRIT_2', 'GRIT_3', 'GRIT_4', 'GRIT_5', 'GRIT_6', 'GRIT_7', 'GRIT_8', 'GRIT_9', 'GRIT_10')
      AND (value IS NOT NULL OR coalesce(value_label, '') <> '')
)
SELECT DISTINCT r.sub_id, h.sub_id IS NOT NULL AS dropped
FROM respondents r LEFT JOIN hits h USING (sub_id)
WHERE r.export_name = 'INTL_410532' AND r.startlanguage IN ('zh-Hans', 'zh-Hant-HK')
