lambda x: CASE
    WHEN x = 0 THEN '0.0'
    WHEN abs(x) >= 0.001 AND abs(x) < 1e7 THEN x::VARCHAR
    ELSE if(x < 0, '-', '')
        || regexp_replace(
               regexp_replace(trim(replace(split_part(abs(x)::VARCHAR, 'e', 1), '.', ''), '0'), '^(.)', '\1.'),
               '\.$', '.0')
        || 'E' || split_part(printf('%.15e', x), 'e', 2)::INT
END
