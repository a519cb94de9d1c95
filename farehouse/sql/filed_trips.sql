(SELECT *,
        split_part(file_path, '/', 2) AS file_month,
        file_month[1:4] AS year,
        file_month[6:7] AS month,
        {{trip_measures}}
 FROM trips)
