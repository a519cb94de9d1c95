SELECT DISTINCT {{trip_columns}}, year, month
FROM {{filed_trips}}
WHERE vendorid IS NOT NULL AND ratecodeid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
