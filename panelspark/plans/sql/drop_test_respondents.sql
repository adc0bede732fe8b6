-- Respondents not marked 'test' (any case, untrimmed) in ref or name.
SELECT DISTINCT sub_id, export_name, ref, name FROM respondents
WHERE NOT coalesce(lower(ref) = 'test', false) AND NOT coalesce(lower(name) = 'test', false)
