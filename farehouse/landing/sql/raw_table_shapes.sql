SELECT table_name, row_count,
       (SELECT count(*)::INT FROM information_schema.columns c WHERE c.table_name = counted.table_name) AS column_count
FROM (SELECT 'trips' AS table_name, count(*) AS row_count FROM trips
      UNION ALL SELECT 'published_trips', count(*) FROM published_trips
      UNION ALL SELECT 'zone_lookup', count(*) FROM zone_lookup
      UNION ALL SELECT 'zone_updates', count(*) FROM zone_updates
      UNION ALL SELECT 'zone_csv_lines', count(*) FROM zone_csv_lines
      UNION ALL SELECT 'landing_objects', count(*) FROM landing_objects
      UNION ALL SELECT 'audited_trips', count(*) FROM audited_trips) counted
