-- Every delivered row of the three batches, with its batch-offset id.
SELECT r.sub_id, r.export_name AS batch,
       'MZ_' || CASE WHEN regexp_matches(trim(r.raw_id, ' ' || chr(9) || chr(13) || chr(10)), '^[0-9]+$')
                     THEN CAST(TRY_CAST(trim(r.raw_id, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) + e.id_offset AS VARCHAR)
                     ELSE trim(r.raw_id, ' ' || chr(9) || chr(13) || chr(10)) END AS respondent_id
FROM respondents r JOIN exports e USING (export_name)
WHERE r.export_name IN ('MZ_AUTO_A', 'MZ_AUTO_B', 'MZ_AUTO_C')
