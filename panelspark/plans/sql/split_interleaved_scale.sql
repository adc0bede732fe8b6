-- The interleaved pilot block split into its two scales by item position.
SELECT sub_id, item,
       CASE WHEN n % 2 = 1 THEN 'Psy_DGI' || CAST((n + 1) // 2 AS VARCHAR) ELSE 'Psy_LOT' || CAST(n // 2 AS VARCHAR) END AS new_item
FROM (SELECT sub_id, item, CAST(regexp_extract(item, '^LoTeDGI_SQ([0-9]{3})$', 1) AS INTEGER) AS n
      FROM answers WHERE regexp_matches(item, '^LoTeDGI_SQ[0-9]{3}$'))
