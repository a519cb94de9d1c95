SELECT location_id, borough, zone, service_zone, delivered_at AS ingestion_date, row_hash,
       delivered_at AS start_date, NULL::TIMESTAMP AS end_date, true AS is_current
FROM {{cleaned_deliveries}}
WHERE NOT is_update
