WITH rides AS (
    SELECT *, isodow(tpep_pickup_datetime)::INT AS weekday_no, hour(tpep_pickup_datetime)::INT AS hour_no,
           seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100 AS plausible
    FROM {{borough_trips}}
    WHERE year_month IS NOT NULL
)
SELECT borough, weekday_no, hour_no, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY borough) AS borough_share,
       sum(trip_distance) FILTER (plausible) / (sum(seconds) FILTER (plausible) / 3600) AS speed_mph
FROM rides
GROUP BY borough, weekday_no, hour_no
