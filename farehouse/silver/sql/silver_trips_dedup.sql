SELECT {{trip_columns}}, min(file_month)[1:4] AS year, min(file_month)[6:7] AS month,
       count(*) AS copy_count, count(DISTINCT file_path) AS file_count
FROM {{filed_trips}}
GROUP BY {{trip_columns}}
