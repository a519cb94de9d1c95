WITH rides AS (
    SELECT ratecodeid, fare_amount AS y, trip_distance AS miles, seconds / 60 AS minutes
    FROM {{filed_trips}}
    WHERE ratecodeid IS NOT NULL AND fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0
      AND trip_distance <= 100
      AND seconds BETWEEN 60 AND 10800
), apart AS (
    -- A price is the slope on the part of its variable that the other variable does not explain.
    SELECT *, miles - regr_slope(miles, minutes) OVER code * minutes AS own_miles,
              minutes - regr_slope(minutes, miles) OVER code * miles AS own_minutes
    FROM rides
    WINDOW code AS (PARTITION BY ratecodeid)
    QUALIFY count(*) OVER code >= 30 AND count(DISTINCT miles) OVER code > 1 AND count(DISTINCT minutes) OVER code > 1
        AND 1 - pow(corr(miles, minutes) OVER code, 2) > 1e-12
), priced AS (
    SELECT *, regr_slope(y, own_miles) OVER code AS a, regr_slope(y, own_minutes) OVER code AS b
    FROM apart
    WINDOW code AS (PARTITION BY ratecodeid)
), fits AS (
    SELECT ratecodeid, count(*) AS trip_count,
           list_transform([avg(y - a * miles - b * minutes), any_value(a), any_value(b),
               stddev_pop(y - a * miles - b * minutes)],
                          lambda x: if(abs(x) <= 1e-6, 0, x)) AS fit
    FROM priced
    GROUP BY ratecodeid
)
SELECT ratecodeid, trip_count, fit[1] AS base_fare, fit[2] AS per_mile, fit[3] AS per_minute, fit[4] AS rmse FROM fits
