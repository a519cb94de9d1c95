SELECT * FROM trips LEFT JOIN zone_lookup ON locationid = pulocationid
