(SELECT *,
        file_name[17:23] AS file_month,
        file_month[1:4] AS year,
        file_month[6:7] AS month,
        {{trip_measures}}
 FROM published_trips
 WHERE regexp_full_match(file_name, 'yellow_tripdata_[0-9]{4}-[0-9]{2}\.parquet'))
