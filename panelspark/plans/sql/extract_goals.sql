-- Each respondent's up to 15 goals with content and age, from exports that asked for goals.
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
    SELECT a.sub_id, a.export_name, coalesce(a.value_label, CASE WHEN a.value = floor(a.value) AND abs(a.value) < 1e15 THEN CAST(CAST(a.value AS BIGINT) AS VARCHAR) ELSE CAST(a.value AS VARCHAR) END) AS content, coalesce(a.value, CASE WHEN regexp_matches(trim(a.value_label, E' \t\r\n'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(a.value_label, E' \t\r\n') AS DOUBLE) END) AS age, CASE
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
goal AS (SELECT * FROM canon WHERE regexp_matches(canonical_item, '^LPSgoal[0-9]+_(content|age)$')),
per AS (
    SELECT sub_id,
           max(CASE WHEN canonical_item = 'LPSgoal1_content' THEN content END) AS goal1_content,
           max(CASE WHEN canonical_item = 'LPSgoal1_age' THEN age END) AS goal1_age,
           max(CASE WHEN canonical_item = 'LPSgoal2_content' THEN content END) AS goal2_content,
           max(CASE WHEN canonical_item = 'LPSgoal2_age' THEN age END) AS goal2_age,
           max(CASE WHEN canonical_item = 'LPSgoal3_content' THEN content END) AS goal3_content,
           max(CASE WHEN canonical_item = 'LPSgoal3_age' THEN age END) AS goal3_age,
           max(CASE WHEN canonical_item = 'LPSgoal4_content' THEN content END) AS goal4_content,
           max(CASE WHEN canonical_item = 'LPSgoal4_age' THEN age END) AS goal4_age,
           max(CASE WHEN canonical_item = 'LPSgoal5_content' THEN content END) AS goal5_content,
           max(CASE WHEN canonical_item = 'LPSgoal5_age' THEN age END) AS goal5_age,
           max(CASE WHEN canonical_item = 'LPSgoal6_content' THEN content END) AS goal6_content,
           max(CASE WHEN canonical_item = 'LPSgoal6_age' THEN age END) AS goal6_age,
           max(CASE WHEN canonical_item = 'LPSgoal7_content' THEN content END) AS goal7_content,
           max(CASE WHEN canonical_item = 'LPSgoal7_age' THEN age END) AS goal7_age,
           max(CASE WHEN canonical_item = 'LPSgoal8_content' THEN content END) AS goal8_content,
           max(CASE WHEN canonical_item = 'LPSgoal8_age' THEN age END) AS goal8_age,
           max(CASE WHEN canonical_item = 'LPSgoal9_content' THEN content END) AS goal9_content,
           max(CASE WHEN canonical_item = 'LPSgoal9_age' THEN age END) AS goal9_age,
           max(CASE WHEN canonical_item = 'LPSgoal10_content' THEN content END) AS goal10_content,
           max(CASE WHEN canonical_item = 'LPSgoal10_age' THEN age END) AS goal10_age,
           max(CASE WHEN canonical_item = 'LPSgoal11_content' THEN content END) AS goal11_content,
           max(CASE WHEN canonical_item = 'LPSgoal11_age' THEN age END) AS goal11_age,
           max(CASE WHEN canonical_item = 'LPSgoal12_content' THEN content END) AS goal12_content,
           max(CASE WHEN canonical_item = 'LPSgoal12_age' THEN age END) AS goal12_age,
           max(CASE WHEN canonical_item = 'LPSgoal13_content' THEN content END) AS goal13_content,
           max(CASE WHEN canonical_item = 'LPSgoal13_age' THEN age END) AS goal13_age,
           max(CASE WHEN canonical_item = 'LPSgoal14_content' THEN content END) AS goal14_content,
           max(CASE WHEN canonical_item = 'LPSgoal14_age' THEN age END) AS goal14_age,
           max(CASE WHEN canonical_item = 'LPSgoal15_content' THEN content END) AS goal15_content,
           max(CASE WHEN canonical_item = 'LPSgoal15_age' THEN age END) AS goal15_age
    FROM goal GROUP BY sub_id
),
resp AS (
    SELECT DISTINCT sub_id, export_name FROM respondents
    WHERE export_name IN (SELECT DISTINCT export_name FROM goal)
)
SELECT r.sub_id, r.export_name AS source_dataset, p.goal1_content, p.goal1_age, p.goal2_content, p.goal2_age, p.goal3_content, p.goal3_age, p.goal4_content, p.goal4_age, p.goal5_content, p.goal5_age, p.goal6_content, p.goal6_age, p.goal7_content, p.goal7_age, p.goal8_content, p.goal8_age, p.goal9_content, p.goal9_age, p.goal10_content, p.goal10_age, p.goal11_content, p.goal11_age, p.goal12_content, p.goal12_age, p.goal13_content, p.goal13_age, p.goal14_content, p.goal14_age, p.goal15_content, p.goal15_age
FROM resp r LEFT JOIN per p USING (sub_id)
