-- Mean FTOS answer per respondent, standardised within its export.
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
canon AS (
    SELECT a.sub_id, a.export_name, coalesce(a.value, CASE WHEN regexp_extract(trim(a.value_label, E' \t\r\n'), '^A?([+-]?[0-9]+(\.[0-9]+)?)$', 1) <> '' THEN TRY_CAST(regexp_extract(trim(a.value_label, E' \t\r\n'), '^A?([+-]?[0-9]+(\.[0-9]+)?)$', 1) AS DOUBLE) END) AS x, CASE
        WHEN regexp_matches(a.item, '^FTOS_(FTOS)?[0-9]+$')
            THEN 'FTOS_' || e.scale_version || '_' || CAST(CAST(regexp_extract(a.item, '^FTOS_(FTOS)?([0-9]+)$', 2) AS INTEGER) AS VARCHAR)
        WHEN regexp_matches(a.item, '^LPS_(LPS)?[0-9]+$')
            THEN 'LPS_' || e.scale_version || '_' || CAST(CAST(regexp_extract(a.item, '^LPS_(LPS)?([0-9]+)$', 2) AS INTEGER) AS VARCHAR)
        WHEN regexp_matches(a.item, '^MiLQ_[0-9]+$')
            THEN 'MLQ_' || CAST(CAST(regexp_extract(a.item, '^MiLQ_([0-9]+)$', 1) AS INTEGER) AS VARCHAR)
        WHEN regexp_matches(a.item, '^CAAS_SQ00[0-9]$')
            THEN 'CAAS_' || CAST(CAST(regexp_extract(a.item, '^CAAS_SQ00([0-9])$', 1) AS INTEGER) AS VARCHAR)
        WHEN regexp_matches(a.item, '^LS_BRS[0-9]+$')
            THEN 'BRS_' || CAST(CAST(regexp_extract(a.item, '^LS_BRS([0-9]+)$', 1) AS INTEGER) AS VARCHAR)
        WHEN regexp_matches(a.item, '^DASS21_DASS[0-9]+$')
            THEN 'DASS_' || CAST(CAST(regexp_extract(a.item, '^DASS21_DASS([0-9]+)$', 1) AS INTEGER) AS VARCHAR)
        WHEN regexp_matches(a.item, '^ESS_ES[0-9]+$')
            THEN 'ES_' || CAST(CAST(regexp_extract(a.item, '^ESS_ES([0-9]+)$', 1) AS INTEGER) AS VARCHAR)
        WHEN a.item IN ('FTOS_X', 'LPS_X', 'CAAS_X') THEN regexp_replace(a.item, 'X$', 'x')
        WHEN regexp_matches(a.item, '^LPSgoals(_goal)?[0-9]+_')
            THEN 'LPSgoal' || CAST(CAST(regexp_extract(a.item, '^LPSgoals(_goal)?([0-9]+)_(.*)$', 2) AS INTEGER) AS VARCHAR)
                 || '_' || regexp_extract(a.item, '^LPSgoals(_goal)?([0-9]+)_(.*)$', 3)
        WHEN regexp_matches(a.item, '^LoTeDGI_SQ[0-9]{3}$')
            THEN CASE WHEN CAST(regexp_extract(a.item, '([0-9]{3})$', 1) AS INTEGER) % 2 = 1
                      THEN 'Psy_DGI' || CAST((CAST(regexp_extract(a.item, '([0-9]{3})$', 1) AS INTEGER) + 1) // 2 AS VARCHAR)
                      ELSE 'Psy_LOT' || CAST(CAST(regexp_extract(a.item, '([0-9]{3})$', 1) AS INTEGER) // 2 AS VARCHAR) END
        ELSE a.item END AS canonical_item
    FROM cur a LEFT JOIN exports e USING (export_name)
),
score AS (
    SELECT sub_id, export_name, avg(x) AS score FROM canon
    WHERE regexp_matches(canonical_item, '^FTOS_(v1|v2|pilot)_[0-9]+$')
      AND TRY_CAST(regexp_extract(canonical_item, '_([0-9]+)$', 1) AS INTEGER) BETWEEN 1 AND 18
    GROUP BY sub_id, export_name
    HAVING avg(x) IS NOT NULL
),
st AS (SELECT export_name, avg(score) AS m, stddev_samp(score) AS sd FROM score GROUP BY export_name)
SELECT s.sub_id, s.export_name AS dataset, s.score,
       CASE WHEN st.sd > 0 THEN (s.score - st.m) / st.sd END AS z,
       coalesce(abs(CASE WHEN st.sd > 0 THEN (s.score - st.m) / st.sd END) > 2, false) AS flagged
FROM score s JOIN st USING (export_name)
