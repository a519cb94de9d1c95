(SELECT location_id, borough, zone, service_zone, delivered_at AS ingestion_date, row_hash, delivered_at AS start_date,
        lead(delivered_at) OVER (PARTITION BY location_id ORDER BY is_update, delivered_at) AS end_date,
        end_date IS NULL AS is_current
 FROM (SELECT * FROM {{zone_winners}}
       QUALIFY row_hash IS DISTINCT FROM lag(row_hash)
           OVER (PARTITION BY location_id ORDER BY is_update, delivered_at)))
