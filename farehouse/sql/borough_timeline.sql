(SELECT location_id, if(is_update, delivered_at, TIMESTAMP '0001-01-01') AS since, max(borough) AS borough
 FROM {{cleaned_deliveries}}
 GROUP BY ALL)
