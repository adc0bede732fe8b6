-- Completion time in seconds and the speeding flag for the two US exports.
SELECT DISTINCT sub_id, export_name,
       (epoch_us(submitdate) - epoch_us(startdate)) / 1e6 AS seconds,
       coalesce((epoch_us(submitdate) - epoch_us(startdate)) / 1e6 < 600, true) AS dropped
FROM respondents WHERE export_name IN ('US_871402', 'US_305117')
