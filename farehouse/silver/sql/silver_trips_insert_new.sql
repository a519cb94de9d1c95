WITH inserted AS (
    SELECT file_month, {{trip_columns}} FROM {{offered_trips}}
    EXCEPT
    SELECT file_month, {{trip_columns}} FROM {{filed_trips}}
), tagged AS (
    SELECT file_month, 'before' AS kind FROM {{filed_trips}}
    UNION ALL SELECT file_month, 'offered' FROM {{offered_trips}}
    UNION ALL SELECT file_month, 'inserted' FROM inserted
)
SELECT file_month,
       count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'offered') AS rows_offered,
       count(*) FILTER (kind = 'inserted') AS rows_inserted,
       count(*) FILTER (kind <> 'offered') AS rows_after
FROM tagged
GROUP BY file_month
