SELECT file_month, count(*) AS row_count,
       count(*) FILTER (vendorid IS NULL OR ratecodeid IS NULL OR pulocationid IS NULL OR dolocationid IS NULL)
           AS incomplete_rows,
       count(*) FILTER (year_month IS DISTINCT FROM file_month) AS stray_rows,
       day(last_day(try_cast(file_month || '-01' AS DATE)))
           - count(DISTINCT pickup_date) FILTER (year_month = file_month) AS missing_days,
       (SELECT count(*) FROM {{filed_trips}} landed WHERE landed.file_month = offered.file_month) AS landed_rows
FROM {{offered_trips}} offered
GROUP BY file_month
