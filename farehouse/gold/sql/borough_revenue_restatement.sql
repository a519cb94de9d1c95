WITH latest AS (SELECT location_id, last(borough ORDER BY since) AS borough FROM {{borough_timeline}}
                GROUP BY location_id)
SELECT year_month, earlier.borough AS borough_then, latest.borough AS borough_now,
       count(*) AS trip_count, sum(fare)::DOUBLE AS total_fare_amount
FROM {{filed_trips}} t
ASOF LEFT JOIN {{borough_timeline}} earlier
    ON earlier.location_id = pulocationid AND tpep_pickup_datetime >= earlier.since
JOIN latest ON latest.location_id = pulocationid
WHERE year_month IS NOT NULL AND earlier.borough IS DISTINCT FROM latest.borough
GROUP BY ALL
