-- Respondents lost to each of the five screens, per dataset, in rule order.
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
block AS (
    SELECT sub_id, export_name, value, value_label,
           TRY_CAST(regexp_extract(item, '^FTOS_(FTOS)?([0-9]+)$', 2) AS INTEGER) AS n,
           coalesce(value,
                    CASE WHEN TRY_CAST(regexp_extract(trim(value_label), '^A?([0-9]+)(\.0)?$', 1) AS BIGINT)
                              BETWEEN 1 AND (CASE WHEN export_name = 'BR_PILOT' THEN 5 ELSE 7 END)
                         THEN TRY_CAST(regexp_extract(trim(value_label), '^A?([0-9]+)(\.0)?$', 1) AS DOUBLE) END) AS x
    FROM cur
    WHERE regexp_matches(item, '^FTOS_(FTOS)?([0-9]+)$')
),
block_in AS (SELECT * FROM block WHERE n BETWEEN 1 AND 18),
held AS (
    SELECT DISTINCT export_name, n FROM block_in WHERE value IS NOT NULL OR value_label IS NOT NULL
),
k AS (SELECT export_name, count(*) AS k FROM held GROUP BY export_name),
prof AS (
    SELECT b.sub_id, any_value(b.export_name) AS export_name,
           count(b.x) AS n_answered, min(b.x) AS x_min, max(b.x) AS x_max,
           list(b.x ORDER BY b.n) AS xs
    FROM block_in b JOIN held h ON b.export_name = h.export_name AND b.n = h.n
    GROUP BY b.sub_id
),
ctl AS (
    SELECT sub_id, max(value) AS control FROM cur WHERE item IN ('FTOS_x', 'FTOS_X') GROUP BY sub_id
),
resp AS (
    SELECT DISTINCT r.sub_id, r.export_name AS dataset, r.startdate, r.submitdate
    FROM respondents r JOIN exports e ON r.export_name = e.export_name
    WHERE NOT e.excluded_from_cleaning
),
base AS (
    SELECT r.sub_id, r.dataset, c.control,
           (epoch_us(r.submitdate) - epoch_us(r.startdate)) / 1e6 AS secs,
           coalesce(p.n_answered, 0) = 0 AS f1,
           coalesce(p.n_answered = k.k AND k.k >= 2 AND p.x_min = p.x_max, false) AS f2,
           coalesce(p.n_answered = k.k AND k.k >= 2
                    AND p.xs[1] <> p.xs[2] AND abs(p.xs[1] - p.xs[2]) = 1
                    AND len(list_filter(range(3, len(p.xs) + 1), lambda i: p.xs[i] <> p.xs[i - 2])) = 0,
                    false) AS f5
    FROM resp r
    LEFT JOIN prof p ON p.sub_id = r.sub_id
    LEFT JOIN k ON k.export_name = p.export_name
    LEFT JOIN ctl c ON c.sub_id = r.sub_id
),
modes AS (
    SELECT dataset, control AS mode FROM (
        SELECT dataset, control,
               row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, control ASC) AS rn
        FROM base WHERE NOT f1 AND NOT f2 AND control IS NOT NULL
        GROUP BY dataset, control
    ) WHERE rn = 1
),
flagged AS (
    SELECT b.dataset,
           CASE WHEN f1 THEN 1
                WHEN f2 THEN 2
                WHEN b.control IS NOT NULL AND b.control <> m.mode THEN 3
                WHEN b.dataset IN ('US_871402', 'US_305117') AND (b.secs IS NULL OR b.secs < 600) THEN 4
                WHEN f5 THEN 5 END AS failed_rule
    FROM base b LEFT JOIN modes m ON m.dataset = b.dataset
),
rules AS (
    SELECT * FROM (VALUES (1, 'empty_block'), (2, 'straight_line'), (3, 'attention'),
                          (4, 'speeding'), (5, 'zigzag')) t(rule_order, rule)
),
ds AS (SELECT dataset, count(*) AS initial FROM flagged GROUP BY dataset),
grid AS (
    SELECT d.dataset, d.initial, r.rule_order, r.rule,
           (SELECT count(*) FROM flagged f WHERE f.dataset = d.dataset AND f.failed_rule = r.rule_order) AS removed
    FROM ds d, rules r
)
SELECT dataset, rule, CAST(rule_order AS INTEGER) AS rule_order, CAST(removed AS BIGINT) AS removed,
       CAST(initial - sum(removed) OVER (PARTITION BY dataset ORDER BY rule_order) AS BIGINT) AS remaining
FROM grid
