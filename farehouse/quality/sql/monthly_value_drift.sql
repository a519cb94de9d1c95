WITH cells AS (
    UNPIVOT (SELECT file_month, fare_amount, trip_distance, tip_amount FROM {{filed_trips}})
    ON fare_amount, trip_distance, tip_amount INTO NAME column_name VALUE x
), pairs AS (
    SELECT column_name, file_month, lag(file_month) OVER by_month AS previous_month, count(*) AS n,
           lag(count(*)) OVER by_month AS previous_n
    FROM cells
    GROUP BY column_name, file_month
    WINDOW by_month AS (PARTITION BY column_name ORDER BY file_month)
), gaps AS (
    SELECT p.*, abs(sum((c.file_month = p.file_month)::INT) OVER up_to_x / n
                    - sum((c.file_month = previous_month)::INT) OVER up_to_x / previous_n) AS gap
    FROM pairs p JOIN cells c ON c.column_name = p.column_name AND c.file_month IN (p.file_month, previous_month)
    WHERE previous_month IS NOT NULL
    WINDOW up_to_x AS (PARTITION BY p.column_name, p.file_month ORDER BY x)
)
SELECT column_name, file_month, previous_month, n AS value_count, max(gap) AS max_share_gap FROM gaps GROUP BY ALL
