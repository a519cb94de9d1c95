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
