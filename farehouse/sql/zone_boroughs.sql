(SELECT location_id, min(borough) AS borough FROM {{cleaned_deliveries}} WHERE NOT is_update GROUP BY location_id)
