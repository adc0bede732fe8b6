-- Corpus-wide respondent ids: export prefix plus the offset integer id, or the trimmed raw id.
WITH r AS (SELECT DISTINCT sub_id, export_name, raw_id FROM respondents),
t AS (
    SELECT r.sub_id, r.export_name, e.id_prefix, e.id_offset,
           trim(r.raw_id, ' ' || chr(9) || chr(13) || chr(10)) AS rid
    FROM r LEFT JOIN exports e USING (export_name)
)
SELECT sub_id, export_name,
       id_prefix || CASE WHEN regexp_matches(rid, '^[0-9]+$')
                         THEN CAST(TRY_CAST(rid AS BIGINT) + coalesce(id_offset, 0) AS VARCHAR)
                         ELSE rid END AS respondent_id
FROM t
