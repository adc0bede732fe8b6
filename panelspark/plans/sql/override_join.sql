-- Latest non-empty manual correction of origin per prefixed id.
WITH r AS (
    SELECT DISTINCT r.sub_id, r.origin,
           e.id_prefix || trim(r.raw_id, ' ' || chr(9) || chr(13) || chr(10)) AS prefixed_id
    FROM respondents r JOIN exports e USING (export_name)
    WHERE r.export_name = 'INTL_410532'
),
c AS (
    SELECT prefixed_id, arg_max(new_value, (entered_at, corr_id)) AS new_value
    FROM corrections
    WHERE column_name = 'origin' AND new_value IS NOT NULL AND new_value <> ''
    GROUP BY prefixed_id
)
SELECT r.sub_id, r.prefixed_id, coalesce(c.new_value, r.origin) AS origin, c.new_value IS NOT NULL AS corrected
FROM r LEFT JOIN c USING (prefixed_id)
