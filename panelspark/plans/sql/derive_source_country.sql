-- Country token before the first underscore of the dataset name.
SELECT export_name, split_part(export_name, '_', 1) AS source_country FROM exports
