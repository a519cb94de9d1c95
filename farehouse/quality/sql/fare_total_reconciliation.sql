WITH amounts AS (
    SELECT file_month, vendorid,
           total_amount::VARCHAR::DECIMAL(18, 2) - list_sum(list_transform(
               [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
                airport_fee, cbd_congestion_fee],
               lambda x: coalesce(x::VARCHAR::DECIMAL(18, 2), 0))) AS difference
    FROM {{filed_trips}}
)
SELECT file_month, vendorid, count(*) AS row_count, count(difference) AS checked_rows,
       count(*) FILTER (difference <> 0) AS mismatch_rows,
       coalesce(sum(difference), 0)::DOUBLE AS net_difference,
       coalesce(sum(abs(difference)), 0)::DOUBLE AS absolute_difference
FROM amounts
GROUP BY ALL
