-- Respondents of exports holding the FTOS block, and whether they left all of it empty.
WITH cur AS (
    SELECT sub_id, export_name, item, value, value_label
    FROM (
        SELECT d.*,
               row_number() OVER (PARTITION BY sub_id, item
                                  ORDER BY answered_at DESC, value DESC NULLS LAST,
                                           value_label DESC NULLS LAST, export_name DESC) AS rn
        FROM (SELECT DISTINCT sub_id, export_name, item, value, value_label, answered_at FROM answers) d
    ) WHERE rn = 1
),
blk AS (
    SELECT *, regexp_matches(item, '^FTOS_(FTOS)?([0-9]+)$') AS in_block,
           value IS NOT NULL OR coalesce(value_label, '') <> '' AS answered
    FROM cur
),
per AS (
    SELECT sub_id, export_name, count(*) FILTER (WHERE in_block AND answered) AS answered,
           bool_or(in_block) AS has_block
    FROM blk GROUP BY sub_id, export_name
),
holding AS (SELECT export_name FROM per GROUP BY export_name HAVING bool_or(has_block))
SELECT sub_id, export_name, CAST(answered AS BIGINT) AS answered, answered = 0 AS dropped
FROM per WHERE export_name IN (SELECT export_name FROM holding)
