-- Country dataset by start language for the second multi-country export.
SELECT DISTINCT sub_id, startlanguage,
       CASE startlanguage WHEN 'es-MX' THEN 'MX' WHEN 'pt-BR' THEN 'BRPT' WHEN 'zh-Hans' THEN 'CN'
            WHEN 'zh-Hant-HK' THEN 'CN' WHEN 'ar' THEN 'IL_AR' WHEN 'AR' THEN 'IL_AR' WHEN 'ms' THEN 'MY'
            ELSE upper(startlanguage) END AS country
FROM respondents
WHERE export_name = 'GLOBAL_562094' AND startlanguage IS NOT NULL AND startlanguage NOT IN ('en', 'hi')
