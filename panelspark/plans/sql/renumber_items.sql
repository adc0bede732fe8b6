-- One export's LPS items renumbered to close the gap at item 5.
SELECT sub_id, item, CASE WHEN n > 5 THEN 'LPS_' || CAST(n - 1 AS VARCHAR) ELSE item END AS new_item, value
FROM (SELECT sub_id, item, value, TRY_CAST(regexp_extract(item, '^LPS_([0-9]+)$', 1) AS INTEGER) AS n
      FROM answers WHERE export_name = 'NL_AUTO' AND regexp_matches(item, '^LPS_[0-9]+$'))
WHERE n IS NOT NULL
