-- One submission per trimmed respondent id of the export with repeated ids.
WITH cur AS (
    SELECT sub_id, export_name, item, value, value_label
    FROM (
        SELECT d.*,
               row_number() OVER (PARTITION BY sub_id, item
                                  ORDER BY answered_at DESC, value DESC NULLS LAST,
                                           value_label DESC NULLS LAST, export_name DESC) AS rn
        FROM (SELECT DISTINCT sub_id, export_name, item, value, value_label, answered_at FROM answers WHERE export_name = 'SK_AUTO') d
    ) WHERE rn = 1
)
, n AS (
    SELECT sub_id, count(*) AS n_answered FROM cur
    WHERE regexp_matches(item, '^(FTOS_(FTOS)?|LPS_(LPS)?)[0-9]+$')
      AND (value IS NOT NULL OR coalesce(value_label, '') <> '')
    GROUP BY sub_id
),
r AS (
    SELECT DISTINCT r.sub_id, trim(r.raw_id, E' \t\r\n') AS rid, r.status, r.duration_secs, r.recorded_date,
           coalesce(n.n_answered, 0) AS n_answered
    FROM respondents r LEFT JOIN n USING (sub_id)
    WHERE r.export_name = 'SK_AUTO'
)
SELECT rid AS raw_id, sub_id, CAST(n_answered AS BIGINT) AS n_answered FROM (
    SELECT *, row_number() OVER (PARTITION BY rid
                                 ORDER BY coalesce(status = 'complete', false) DESC, n_answered DESC,
                                          duration_secs DESC NULLS LAST, recorded_date DESC NULLS LAST,
                                          sub_id ASC) AS rk
    FROM r
) WHERE rk = 1
