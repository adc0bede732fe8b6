-- Letter codes of the pilot export ranked densely per question in code-point order.
WITH cur AS (
    SELECT sub_id, export_name, item, value, value_label
    FROM (
        SELECT d.*,
               row_number() OVER (PARTITION BY sub_id, item
                                  ORDER BY answered_at DESC, value DESC NULLS LAST,
                                           value_label DESC NULLS LAST, export_name DESC) AS rn
        FROM (SELECT DISTINCT sub_id, export_name, item, value, value_label, answered_at FROM answers WHERE export_name = 'BR_PILOT') d
    ) WHERE rn = 1
),
codes AS (
    SELECT item, value_label, dense_rank() OVER (PARTITION BY item ORDER BY encode(value_label)) AS code
    FROM (SELECT DISTINCT item, value_label FROM cur WHERE coalesce(value_label, '') <> '')
)
SELECT c.sub_id, c.item, CAST(k.code AS INTEGER) AS code, c.value_label AS label
FROM cur c LEFT JOIN codes k ON k.item = c.item AND k.value_label = c.value_label
