-- Each line of a .csv file as a list of unquoted fields. A blank one is the header only if all are blank.
SELECT *, trim(line_text, ' ' || chr(9)) = '' AS is_blank,
    line_no = first_value(line_no) OVER (PARTITION BY file_path ORDER BY is_blank, line_no) AS is_header,
    [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
     FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM report_csv_lines
WHERE ends_with(file_path, '.csv')
