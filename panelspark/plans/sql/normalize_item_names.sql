-- Every exported question name with its canonical name under the ordered rename rules.
SELECT export_name, item, canonical_item, canonical_item <> item AS changed FROM (
    SELECT DISTINCT a.export_name, a.item, CASE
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
    FROM answers a LEFT JOIN exports e USING (export_name)
)
