WITH days AS (SELECT pulocationid, pickup_date, count(*) AS n FROM {{filed_trips}} GROUP BY ALL)
SELECT today.pulocationid, today.pickup_date, today.n AS trip_count, sum(earlier.n) / 4 AS baseline,
       today.n / baseline AS spike_ratio
FROM days today
JOIN days earlier ON earlier.pulocationid = today.pulocationid
  AND today.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)
GROUP BY today.pulocationid, today.pickup_date, today.n
HAVING today.n >= 5 AND today.n > 2 * baseline
