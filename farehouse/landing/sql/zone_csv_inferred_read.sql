WITH header AS (
    SELECT generate_subscripts(fields, 1)::INT AS column_position, unnest(fields) AS column_name
    FROM {{csv_lines}} WHERE is_header
), cells AS (
    SELECT column_position, column_name, is_header,
           if(fields[column_position] IN {{missing_value_tokens}}, NULL, fields[column_position]) AS text
    FROM header LEFT JOIN {{csv_lines}} ON NOT is_header
)
SELECT column_position, column_name,
       CASE WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'number'
            ELSE 'text' END AS inferred_type,
       count(is_header) AS row_count,
       count(is_header) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count
FROM cells
GROUP BY column_position, column_name
