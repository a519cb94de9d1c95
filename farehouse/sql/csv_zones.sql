(SELECT if(regexp_full_match(fields[1], '[+-]?[0-9]+'), try_cast(fields[1] AS BIGINT), NULL) AS locationid,
        nullif(fields[2], '') AS borough,
        nullif(fields[3], '') AS zone,
        nullif(fields[4], '') AS service_zone
 FROM {{csv_lines}}
 WHERE NOT is_header)
