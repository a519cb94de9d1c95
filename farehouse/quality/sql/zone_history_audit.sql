-- A merged history has no faults, and a first load only those of the lookup it came from.
SELECT 'first_load' AS history_name, locationid AS location_id, TIMESTAMP '2025-06-01' AS start_date,
       if(locationid IS NULL, 'null_key', 'repeated_version') AS fault, count(*) AS version_count
FROM zone_lookup
GROUP BY locationid
HAVING locationid IS NULL OR count(*) > 1
