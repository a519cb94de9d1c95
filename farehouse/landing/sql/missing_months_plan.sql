SELECT year_month, plan_order, plan_order <= 6 AS in_next_run, source_file, landing_path
FROM {{missing_months}}
