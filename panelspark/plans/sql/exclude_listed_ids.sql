-- Respondents of the first multi-country export not on the duplicate list.
SELECT DISTINCT r.sub_id, r.raw_id FROM respondents r
WHERE r.export_name = 'INTL_410532'
  AND NOT EXISTS (
      SELECT 1 FROM listed_duplicates l
      WHERE regexp_matches(trim(r.raw_id, ' ' || chr(9) || chr(13) || chr(10)), '^[0-9]+$')
        AND TRY_CAST(trim(r.raw_id, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) + 22200000 = l.listed_id)
