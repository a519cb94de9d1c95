SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       charge.total_amount AS cancelled_amount
FROM trips charge
JOIN trips reversal USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
WHERE charge.total_amount > 0 AND reversal.total_amount = -charge.total_amount
