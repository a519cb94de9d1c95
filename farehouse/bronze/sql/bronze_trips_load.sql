SELECT {{trip_columns}}, year, month, TIMESTAMP '2026-12-15' AS ingestion_date
FROM {{filed_trips}}
