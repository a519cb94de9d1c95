SELECT {{trip_columns}}, year, month
FROM {{filed_trips}}
WHERE file_month BETWEEN '2025-11' AND '2026-02'
