sha256(concat_ws('||',
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    list_transform([trip_distance], {{printed_double}})[1],
    ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
    list_aggregate(
        list_transform(
            [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
             congestion_surcharge, airport_fee, cbd_congestion_fee],
            {{printed_double}}),
        'string_agg', '||'),
    year, month))
