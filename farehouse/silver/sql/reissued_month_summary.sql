WITH differences AS (
    WITH stacked AS (
        SELECT file_month, {{trip_columns}}, true AS is_landed
        FROM {{filed_trips}} WHERE split_part(file_path, '/', 3) = 'yellow_tripdata.parquet'
        UNION ALL
        SELECT file_month, {{trip_columns}}, false FROM {{offered_trips}}
    )
    SELECT file_month, {{trip_columns}}, count(*) FILTER (is_landed) AS landed_copies,
           count(*) FILTER (NOT is_landed) AS published_copies
    FROM stacked
    WHERE file_month IN (SELECT file_month FROM stacked GROUP BY file_month HAVING count(DISTINCT is_landed) = 2)
    GROUP BY ALL
    HAVING landed_copies <> published_copies
), keys AS (
    SELECT file_month, bool_or(gained > 0) AS gains, bool_or(gained < 0) AS loses, sum(gained) AS net_rows,
           sum(gained * fare_amount::VARCHAR::DECIMAL(18, 2)) AS fare,
           concat_ws(', ',
               if(count(DISTINCT [passenger_count]) > 1, 'passenger_count', NULL),
               if(count(DISTINCT [trip_distance]) > 1, 'trip_distance', NULL),
               if(count(DISTINCT [ratecodeid]) > 1, 'ratecodeid', NULL),
               if(count(DISTINCT [store_and_fwd_flag]) > 1, 'store_and_fwd_flag', NULL),
               if(count(DISTINCT [payment_type]) > 1, 'payment_type', NULL),
               if(count(DISTINCT [fare_amount]) > 1, 'fare_amount', NULL),
               if(count(DISTINCT [extra]) > 1, 'extra', NULL),
               if(count(DISTINCT [mta_tax]) > 1, 'mta_tax', NULL),
               if(count(DISTINCT [tip_amount]) > 1, 'tip_amount', NULL),
               if(count(DISTINCT [tolls_amount]) > 1, 'tolls_amount', NULL),
               if(count(DISTINCT [improvement_surcharge]) > 1, 'improvement_surcharge', NULL),
               if(count(DISTINCT [total_amount]) > 1, 'total_amount', NULL),
               if(count(DISTINCT [congestion_surcharge]) > 1, 'congestion_surcharge', NULL),
               if(count(DISTINCT [airport_fee]) > 1, 'airport_fee', NULL),
               if(count(DISTINCT [cbd_congestion_fee]) > 1, 'cbd_congestion_fee', NULL)) AS varying_columns
    FROM (SELECT *, (published_copies - landed_copies)::INT AS gained FROM differences)
    GROUP BY file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
)
SELECT file_month, CASE WHEN gains AND loses THEN 'corrected' WHEN gains THEN 'added' ELSE 'removed' END AS change,
       if(gains AND loses, varying_columns, NULL) AS changed_columns, count(*) AS trip_keys,
       sum(net_rows)::BIGINT AS row_difference, coalesce(sum(fare), 0)::DOUBLE AS fare_difference
FROM keys
GROUP BY ALL
