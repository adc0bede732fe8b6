-- Every current answer as a number: the value, else its label read as a decimal.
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
SELECT sub_id, item,
       coalesce(value, CASE WHEN regexp_matches(trim(value_label, E' \t\r\n'), '^[+-]?[0-9]+(\.[0-9]+)?$')
                            THEN TRY_CAST(trim(value_label, E' \t\r\n') AS DOUBLE) END) AS numeric
FROM cur
