WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS n, list_sort(list(seconds)) AS durations
    FROM {{filed_trips}}
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND seconds > 0
    GROUP BY ALL
)
SELECT pulocationid, dolocationid, n AS trip_count, durations[(50 * n + 99) // 100] AS p50_seconds,
       durations[(90 * n + 99) // 100] AS p90_seconds, durations[(99 * n + 99) // 100] AS p99_seconds
FROM routes
