SELECT file_month, year_month AS pickup_month,
       date_diff('month', (year_month || '-01')::DATE, (file_month || '-01')::DATE)::INT AS months_late,
       count(*) AS trip_count, count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS file_share,
       sum(fare)::DOUBLE AS total_fare_amount
FROM {{filed_trips}}
GROUP BY file_month, year_month
