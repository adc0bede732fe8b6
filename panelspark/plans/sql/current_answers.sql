-- One current answer per submission and exported question.
SELECT sub_id, export_name, item, value, value_label, answered_at, CAST(n_versions AS BIGINT) AS n_versions
FROM (
    SELECT d.*,
           count(*) OVER (PARTITION BY sub_id, item) AS n_versions,
           row_number() OVER (PARTITION BY sub_id, item
                              ORDER BY answered_at DESC, value DESC NULLS LAST,
                                       value_label DESC NULLS LAST, export_name DESC) AS rn
    FROM (SELECT DISTINCT sub_id, export_name, item, value, value_label, answered_at FROM answers) d
) WHERE rn = 1
