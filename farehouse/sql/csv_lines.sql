(SELECT line_no,
        line_no = (SELECT min(line_no) FROM zone_csv_lines) AS is_header,
        list_transform(
            regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
            lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS fields
 FROM zone_csv_lines
 WHERE is_header OR trim(line_text, ' ') <> '')
