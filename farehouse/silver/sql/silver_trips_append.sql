SELECT {{trip_columns}}, year, month, TIMESTAMP '2026-12-15' AS ingestion_date, {{trip_hash}} AS row_hash
FROM {{filed_trips}}
