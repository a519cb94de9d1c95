SELECT {{trip_columns}}, year, month,
       CASE WHEN vendorid IS NULL OR ratecodeid IS NULL OR pulocationid IS NULL OR dolocationid IS NULL
           THEN 'missing_required'
            WHEN seconds IS NULL OR seconds < 0 THEN 'bad_times'
            WHEN pulocationid NOT IN {{known_zones}} OR dolocationid NOT IN {{known_zones}} THEN 'unknown_zone'
       END AS reject_reason
FROM {{filed_trips}}
