-- Consecutive ids in sub_id order within each paper-typed export.
WITH ids AS (
    SELECT DISTINCT r.sub_id, r.export_name, e.id_prefix
    FROM respondents r JOIN exports e USING (export_name)
    WHERE e.file_format = 'xlsx'
)
SELECT sub_id, export_name,
       CAST(row_number() OVER (PARTITION BY export_name ORDER BY sub_id)
            + CASE WHEN export_name = 'RS_AUTO' THEN 100 ELSE 0 END AS BIGINT) AS seq,
       id_prefix || CAST(row_number() OVER (PARTITION BY export_name ORDER BY sub_id)
            + CASE WHEN export_name = 'RS_AUTO' THEN 100 ELSE 0 END AS VARCHAR) AS new_id
FROM ids
