(SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL
 UNION
 SELECT locationid FROM zone_updates WHERE locationid IS NOT NULL)
