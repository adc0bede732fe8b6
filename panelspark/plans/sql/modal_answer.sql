-- Most frequent answer to each attention-control item per export, ties to the smallest.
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
counts AS (
    SELECT export_name AS dataset, item, value, count(*) AS cnt
    FROM cur WHERE item IN ('FTOS_x', 'FTOS_X', 'LPS_x', 'LPS_X') AND value IS NOT NULL
    GROUP BY ALL
)
SELECT dataset, item, value AS mode, CAST(cnt AS BIGINT) AS n_mode, CAST(n_answered AS BIGINT) AS n_answered
FROM (
    SELECT *, sum(cnt) OVER (PARTITION BY dataset, item) AS n_answered,
           row_number() OVER (PARTITION BY dataset, item ORDER BY cnt DESC, value ASC) AS rn
    FROM counts
) WHERE rn = 1
