(SELECT * FROM {{cleaned_deliveries}}
 WHERE location_id IS NOT NULL
 QUALIFY row_number() OVER (
     PARTITION BY location_id, is_update, delivered_at
     ORDER BY borough DESC NULLS LAST, zone DESC NULLS LAST, service_zone DESC NULLS LAST) = 1)
