-- Collected items per respondent, with 999 where unanswered.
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
    SELECT a.sub_id, a.export_name, a.value, a.value_label, CASE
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
           coalesce(a.value, CASE WHEN regexp_matches(trim(a.value_label, E' \t\r\n'), '^[+-]?[0-9]+(\.[0-9]+)?$')
                                  THEN TRY_CAST(trim(a.value_label, E' \t\r\n') AS DOUBLE) END) AS x
    FROM cur a LEFT JOIN exports e USING (export_name)
),
held AS (
    SELECT DISTINCT export_name, canonical_item FROM canon WHERE value IS NOT NULL OR value_label IS NOT NULL
),
per_item AS (SELECT sub_id, canonical_item, max(x) AS x FROM canon GROUP BY ALL),
resp AS (SELECT DISTINCT sub_id, export_name, raw_id FROM respondents),
coded AS (
    SELECT r.sub_id, r.export_name, h.canonical_item, coalesce(p.x, 999) AS nonresponse,
           CASE WHEN starts_with(r.export_name, 'NL') AND h.canonical_item = 'LPS_v2_6'
                     AND coalesce(TRY_CAST(CASE WHEN regexp_matches(trim(r.raw_id, E' \t\r\n'), '^[0-9]+$')
                                                THEN trim(r.raw_id, E' \t\r\n') END AS BIGINT) <= 97, false)
                THEN 991 ELSE coalesce(p.x, 999) END AS coded
    FROM resp r JOIN held h USING (export_name)
    LEFT JOIN per_item p ON p.sub_id = r.sub_id AND p.canonical_item = h.canonical_item
)
SELECT sub_id, canonical_item, CAST(nonresponse AS DOUBLE) AS coded FROM coded
