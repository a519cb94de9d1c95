SELECT * FROM trips WHERE NOT EXISTS (SELECT 1 FROM zone_lookup WHERE locationid = pulocationid)
