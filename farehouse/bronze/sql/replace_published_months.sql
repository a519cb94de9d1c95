SELECT {{trip_columns}}, year, month, TIMESTAMP '2026-12-01' AS ingestion_date
FROM {{filed_trips}}
WHERE file_month NOT IN (SELECT file_month FROM {{offered_trips}})
UNION ALL
SELECT {{trip_columns}}, year, month, TIMESTAMP '2026-12-15'
FROM {{offered_trips}}
