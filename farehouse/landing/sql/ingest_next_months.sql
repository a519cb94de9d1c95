SELECT year_month,
       if(count(file_name) > 0, 'loaded', 'unavailable') AS status,
       count(file_name) AS row_count,
       if(count(file_name) > 0, any_value(m.landing_path), NULL) AS landing_path
FROM {{missing_months}} m
LEFT JOIN published_trips ON file_name = source_file
WHERE plan_order <= 6
GROUP BY year_month
