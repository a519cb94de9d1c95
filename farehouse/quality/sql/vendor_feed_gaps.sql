WITH silent AS (
    SELECT vendorid, pickup_date FROM (SELECT DISTINCT vendorid FROM trips WHERE vendorid IS NOT NULL), {{covered_days}}
    EXCEPT
    SELECT vendorid, pickup_date FROM {{filed_trips}}
), runs AS (
    SELECT *, pickup_date - (row_number() OVER (PARTITION BY vendorid ORDER BY pickup_date))::INT AS run FROM silent
)
SELECT vendorid, min(pickup_date) AS gap_start, max(pickup_date) AS gap_end, count(*)::INT AS gap_days
FROM runs
GROUP BY vendorid, run
