SELECT {{trip_columns}}, year, month, location_id, borough, zone, service_zone
FROM {{filed_trips}} t
LEFT JOIN (SELECT * FROM {{zone_versions}} WHERE is_current) z ON location_id = pulocationid
