SELECT * FROM {{zone_versions}}
