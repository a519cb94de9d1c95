WITH typed AS (
    SELECT file_month, {'text': COLUMNS(* EXCLUDE (file_month))::VARCHAR}
    FROM (SELECT split_part(file_path, '/', 2) AS file_month, * EXCLUDE (file_path)
                 REPLACE (epoch_us(tpep_pickup_datetime) AS tpep_pickup_datetime,
                     epoch_us(tpep_dropoff_datetime) AS tpep_dropoff_datetime)
          FROM trips)
), cells AS (
    SELECT file_month, column_name, if(cell.text = '-0.0', '0.0', cell.text) AS text,
           if(column_name = 'store_and_fwd_flag', NULL, cell.text)::DOUBLE / if(column_name LIKE '%datetime', 1e6, 1)
               AS number
    FROM (UNPIVOT typed ON COLUMNS(* EXCLUDE (file_month)) INTO NAME column_name VALUE cell)
)
SELECT file_month, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count, min(number) AS min_value, max(number) AS max_value
FROM cells
GROUP BY ALL
