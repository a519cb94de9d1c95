WITH stacked AS (
    SELECT {{trip_columns}}, year, month, false AS is_source FROM {{filed_trips}}
    UNION ALL
    SELECT {{trip_columns}}, year, month, true FROM {{offered_trips}}
)
SELECT * EXCLUDE (is_source),
       CASE WHEN NOT is_source THEN 'kept' WHEN bool_and(is_source) OVER same_key
           THEN 'inserted' ELSE 'replaced' END AS outcome
FROM stacked
WINDOW same_key AS (PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
QUALIFY is_source OR NOT bool_or(is_source) OVER same_key
