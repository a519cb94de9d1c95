SELECT year_month, (row_number() OVER (PARTITION BY year_month ORDER BY count(*) DESC, pulocationid, dolocationid))::INT
           AS route_rank,
       pulocationid, dolocationid, count(*) AS trip_count, sum(fare)::DOUBLE AS total_fare_amount
FROM {{filed_trips}}
WHERE year_month IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY year_month, pulocationid, dolocationid
QUALIFY route_rank <= 10
