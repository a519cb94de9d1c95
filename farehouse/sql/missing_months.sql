(SELECT year_month, (row_number() OVER (ORDER BY year_month))::INT AS plan_order,
        'yellow_tripdata_' || year_month || '.parquet' AS source_file,
        'yellow_taxi/' || year_month || '/yellow_tripdata.parquet' AS landing_path
 FROM (SELECT strftime(first_day, '%Y-%m') AS year_month
       FROM generate_series(DATE '2025-06-01', DATE '2026-12-01', INTERVAL 1 MONTH) months(first_day))
 WHERE landing_path NOT IN (SELECT object_name FROM landing_objects))
