(SELECT locationid AS location_id, texts[1] AS borough, texts[2] AS zone, texts[3] AS service_zone, is_update,
        delivered_at,
        sha256(concat_ws('||', locationid, texts[1], texts[2], texts[3])) AS row_hash
 FROM (SELECT *, {{tidied_texts}} AS texts
       FROM (SELECT *, TIMESTAMP '2025-06-01' AS delivered_at, false AS is_update FROM zone_lookup
             UNION ALL
             SELECT *, true FROM zone_updates)))
