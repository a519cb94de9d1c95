WITH listed AS (
    SELECT object_name AS file_path, size_bytes
    FROM landing_objects
    WHERE regexp_full_match(object_name, 'yellow_taxi/[^/]+/[^/]+\.parquet')
), counted AS (
    SELECT file_path, count(*) AS n FROM trips GROUP BY file_path
)
SELECT file_path,
       CASE WHEN size_bytes IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'no_rows' ELSE 'ok' END AS status,
       regexp_full_match(file_path, 'yellow_taxi/[0-9]{4}-[0-9]{2}/yellow_tripdata\.parquet') AS is_standard_name,
       size_bytes,
       coalesce(n, 0) AS row_count
FROM listed FULL JOIN counted USING (file_path)
