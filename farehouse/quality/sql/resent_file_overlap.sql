SELECT file_path, count(*) AS row_count, count(*) FILTER (turn = 1) AS new_trips,
       count(*) FILTER (turn > 1) / count(*) AS repeated_share
FROM (SELECT file_path,
             row_number() OVER (
                 PARTITION BY {{trip_columns}}
                 ORDER BY file_month, split_part(file_path, '/', 3) <> 'yellow_tripdata.parquet', file_path) AS turn
      FROM {{filed_trips}})
GROUP BY file_path
