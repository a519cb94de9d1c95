SELECT if(z.borough IN {{missing_value_tokens}}, NULL, z.borough) AS borough,
       sum(fare)::DOUBLE AS total_fare_amount, format('{:,.2f}', sum(fare)::DOUBLE) AS total_fare_text
FROM {{filed_trips}} t LEFT JOIN zone_lookup z ON locationid = pulocationid
GROUP BY 1
