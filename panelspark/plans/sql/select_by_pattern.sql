-- Answer rows whose question starts with a kept prefix and no dropped prefix, ignoring case.
SELECT sub_id, export_name, item, value, value_label, answered_at FROM answers
WHERE (starts_with(lower(item), 'ftos') OR starts_with(lower(item), 'lps') OR starts_with(lower(item), 'mlq')
       OR starts_with(lower(item), 'milq'))
  AND NOT starts_with(lower(item), 'lpsgoal')
