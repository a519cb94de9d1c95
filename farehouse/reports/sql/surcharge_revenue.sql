SELECT year_month, charge_name, count(*) FILTER (amount > 0) AS charged_trips,
       count(*) - count(amount) AS missing_trips,
       sum(if(amount > 0, amount, 0)::VARCHAR::DECIMAL(18, 2))::DOUBLE AS collected_amount,
       sum(if(amount < 0, -amount, 0)::VARCHAR::DECIMAL(18, 2))::DOUBLE AS refunded_amount
FROM {{filed_trips}}
UNPIVOT INCLUDE NULLS (amount FOR charge_name IN (
    extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee))
WHERE year_month IS NOT NULL
GROUP BY ALL
