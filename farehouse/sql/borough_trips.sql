(SELECT t.*, z.borough FROM {{filed_trips}} t LEFT JOIN {{zone_boroughs}} z ON z.location_id = t.pulocationid)
