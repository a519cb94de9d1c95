WITH in_file AS (
    SELECT locationid AS location_id, texts, sha256(concat_ws('||', locationid, texts[1], texts[2], texts[3])) AS row_hash
    FROM (SELECT *, {{tidied_texts}} AS texts FROM {{csv_zones}} WHERE locationid IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY locationid
        ORDER BY texts[1] DESC NULLS LAST, texts[2] DESC NULLS LAST, texts[3] DESC NULLS LAST) = 1
), earlier AS (
    SELECT location_id, [borough, zone, service_zone] AS texts, row_hash FROM {{zone_versions}} WHERE is_current
), merged AS (
    SELECT location_id,
           CASE WHEN in_file.row_hash IS NULL THEN 'absent' WHEN earlier.row_hash IS NULL THEN 'new'
                WHEN in_file.row_hash = earlier.row_hash THEN 'unchanged' ELSE 'changed' END AS outcome,
           if(outcome IN ('new', 'changed'), in_file.texts, earlier.texts) AS final
    FROM in_file FULL JOIN earlier USING (location_id)
)
SELECT location_id, final[1] AS borough, final[2] AS zone, final[3] AS service_zone, outcome,
       (SELECT count(*) FROM trips WHERE pulocationid = location_id) AS trip_count
FROM merged
