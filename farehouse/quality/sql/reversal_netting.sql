WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                            total_amount) AS turn
    FROM {{filed_trips}}
    WHERE year_month IS NOT NULL AND total_amount <> 0
), paired AS (
    SELECT year_month, total_amount > 0 AS is_charge, total_amount::VARCHAR::DECIMAL(18, 2) AS amount,
           count(*) OVER (
               PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                            abs(total_amount), turn) = 2 AS in_pair
    FROM numbered
)
SELECT year_month, count(*) FILTER (is_charge) AS charge_count, count(*) FILTER (NOT is_charge) AS reversal_count,
       count(*) FILTER (is_charge AND in_pair) AS pair_count,
       count(*) FILTER (NOT is_charge AND NOT in_pair) AS open_reversals,
       sum(if(is_charge AND in_pair, amount, 0))::DOUBLE AS cancelled_amount,
       sum(if(is_charge AND NOT in_pair, amount, 0))::DOUBLE AS standing_amount
FROM paired
GROUP BY year_month
