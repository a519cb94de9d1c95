SELECT *, TIMESTAMP '2026-12-15' AS ingestion_date
FROM {{csv_zones}}
