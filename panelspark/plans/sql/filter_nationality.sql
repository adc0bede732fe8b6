-- Respondents with nationality code 46.
SELECT DISTINCT sub_id, export_name, nationality_code FROM respondents WHERE nationality_code = 46
