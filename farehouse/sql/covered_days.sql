(SELECT unnest(generate_series(DATE '2025-06-01', last_day((max(file_month) || '-01')::DATE), INTERVAL 1 DAY))::DATE
            AS pickup_date
 FROM {{filed_trips}})
