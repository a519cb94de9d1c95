SELECT pickup_date, count(*) FILTER (NOT late) AS on_time_trips, sum(if(late, 0, fare))::DOUBLE AS on_time_fare,
       count(*) FILTER (late) AS late_trips, sum(if(late, fare, 0))::DOUBLE AS late_fare
FROM (SELECT *, (file_month || '-01')::DATE - pickup_date > 7 AS late FROM {{filed_trips}})
WHERE pickup_date IS NOT NULL
GROUP BY pickup_date
