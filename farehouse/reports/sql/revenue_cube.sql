SELECT grouping(year_month, borough, payment_type)::INT AS rolled_up, year_month, borough, payment_type,
       count(*) AS trip_count, sum(fare)::DOUBLE AS total_fare_amount, sum(distance)::DOUBLE AS total_trip_distance,
       count(DISTINCT pulocationid) AS zone_count
FROM {{borough_trips}}
GROUP BY CUBE (year_month, borough, payment_type)
HAVING count(*) > 0
