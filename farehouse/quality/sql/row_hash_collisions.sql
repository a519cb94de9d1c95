SELECT {{trip_hash}} AS row_hash, year, month, count(DISTINCT ({{trip_columns}})) AS variant_count,
       count(*) AS row_count
FROM {{filed_trips}}
GROUP BY 1, 2, 3
HAVING variant_count > 1
