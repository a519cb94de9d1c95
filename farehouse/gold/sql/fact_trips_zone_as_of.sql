SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount,
       pickup.borough AS pickup_borough, dropoff.borough AS dropoff_borough
FROM trips
ASOF LEFT JOIN {{borough_timeline}} pickup ON pickup.location_id = pulocationid AND tpep_pickup_datetime >= pickup.since
ASOF LEFT JOIN {{borough_timeline}} dropoff
    ON dropoff.location_id = dolocationid AND tpep_dropoff_datetime >= dropoff.since
