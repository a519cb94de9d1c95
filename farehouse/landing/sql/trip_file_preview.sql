SELECT file_path,
       (row_number() OVER (PARTITION BY file_path ORDER BY tpep_pickup_datetime, {{trip_columns}}))::INT AS row_no,
       {{trip_columns}}
FROM trips
QUALIFY row_no <= 5
