WITH records AS (
    SELECT row_number() OVER (ORDER BY line_no)::INT AS row_no,
           list_transform(fields, lambda field: if(field IN {{missing_value_tokens}}, NULL, field)) AS texts
    FROM {{csv_lines}}
    WHERE NOT is_header
)
SELECT row_no, texts[1] AS locationid, texts[2] AS borough, texts[3] AS zone, texts[4] AS service_zone
FROM records
WHERE row_no <= 5
