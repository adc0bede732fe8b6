-- Respondents who gave one answer to every FTOS item their export holds.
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
    SELECT a.*, CASE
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
        ELSE a.item END AS canonical_item,
           coalesce(a.value, CASE WHEN regexp_extract(trim(a.value_label, E' \t\r\n'), '^A?([+-]?[0-9]+(\.[0-9]+)?)$', 1) <> ''
                                  THEN TRY_CAST(regexp_extract(trim(a.value_label, E' \t\r\n'), '^A?([+-]?[0-9]+(\.[0-9]+)?)$', 1) AS DOUBLE) END) AS x
    FROM cur a LEFT JOIN exports e USING (export_name)
),
block AS (
    SELECT *, TRY_CAST(regexp_extract(canonical_item, '^FTOS_(v1|v2|pilot)_([0-9]+)$', 2) AS INTEGER) AS n FROM canon
    WHERE regexp_matches(canonical_item, '^FTOS_(v1|v2|pilot)_([0-9]+)$')
),
blk AS (SELECT * FROM block WHERE n BETWEEN 1 AND 18),
held AS (SELECT DISTINCT export_name, n FROM blk WHERE value IS NOT NULL OR value_label IS NOT NULL),
k AS (SELECT export_name, count(*) AS k FROM held GROUP BY export_name),
resp AS (SELECT sub_id, min(export_name) AS export_name FROM cur GROUP BY sub_id),
bx AS (SELECT sub_id, n, max(x) AS x FROM blk GROUP BY sub_id, n),
prof AS (
    SELECT r.sub_id, r.export_name, k.k, count(bx.x) AS n_answered, min(bx.x) AS x_min, max(bx.x) AS x_max,
           list(bx.x ORDER BY h.n) AS xs
    FROM resp r JOIN k USING (export_name) JOIN held h USING (export_name)
    LEFT JOIN bx ON bx.sub_id = r.sub_id AND bx.n = h.n
    GROUP BY r.sub_id, r.export_name, k.k
)
SELECT sub_id, export_name, coalesce(n_answered = k AND k >= 2 AND x_min = x_max, false) AS dropped
FROM prof WHERE k >= 2
