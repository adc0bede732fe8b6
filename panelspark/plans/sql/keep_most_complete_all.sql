-- The most complete submission of each respondent id of every export.
WITH n AS (
    SELECT sub_id, count(*) AS n_answered FROM (
        SELECT *, row_number() OVER (PARTITION BY sub_id, item ORDER BY answered_at DESC, value DESC NULLS LAST,
                                     value_label DESC NULLS LAST, export_name DESC) AS rn FROM answers
    )
    WHERE rn = 1 AND regexp_full_match(item, '(FTOS_(FTOS)?|LPS_(LPS)?)[0-9]+') AND (value IS NOT NULL OR coalesce(value_label, '') <> '')
    GROUP BY sub_id
),
r AS (
    SELECT DISTINCT export_name, trim(raw_id, E' \t\r\n') AS rid, sub_id, status, duration_secs, recorded_date,
           coalesce(n_answered, 0) AS n_answered
    FROM respondents LEFT JOIN n USING (sub_id)
)
SELECT export_name, rid AS raw_id, sub_id, n_answered, n_submissions FROM (
    SELECT *, count(*) OVER (PARTITION BY export_name, rid) AS n_submissions,
           row_number() OVER (PARTITION BY export_name, rid
                              ORDER BY coalesce(status = 'complete', false) DESC, n_answered DESC, duration_secs DESC NULLS LAST,
                                       recorded_date DESC NULLS LAST, sub_id) AS rk
    FROM r
) WHERE rk = 1
