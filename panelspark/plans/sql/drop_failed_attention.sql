-- Respondents whose attention-control answer differs from their export's modal answer.
WITH cur AS (
    SELECT sub_id, export_name, item, value, value_label
    FROM (
        SELECT d.*,
               row_number() OVER (PARTITION BY sub_id, item
                                  ORDER BY answered_at DESC, value DESC NULLS LAST,
                                           value_label DESC NULLS LAST, export_name DESC) AS rn
        FROM (SELECT DISTINCT sub_id, export_name, item, value, value_label, answered_at FROM answers ) d
    ) WHERE rn = 1
)
, per AS (
    SELECT sub_id, export_name, max(value) FILTER (WHERE item IN ('FTOS_x', 'FTOS_X')) AS control_value
    FROM cur GROUP BY sub_id, export_name
),
modes AS (
    SELECT export_name, control_value AS mode FROM (
        SELECT export_name, control_value,
               row_number() OVER (PARTITION BY export_name ORDER BY count(*) DESC, control_value ASC) AS rn
        FROM per WHERE control_value IS NOT NULL GROUP BY export_name, control_value
    ) WHERE rn = 1
)
SELECT p.sub_id, p.export_name, p.control_value, m.mode, coalesce(p.control_value <> m.mode, false) AS dropped
FROM per p JOIN modes m USING (export_name)
