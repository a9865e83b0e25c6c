WITH files AS ($csv_files), parsed AS ($csv_scan)
SELECT file_path,
    CASE WHEN NOT ends_with(file_path, '.csv') THEN 'ignored'
        WHEN missing_columns IS NULL THEN 'ok' ELSE 'bad_header' END
        AS status,
    missing_columns,
    count(line_no) AS records,
    count(*) FILTER (street IS NOT NULL AND severity IS NOT NULL) AS training_records,
    count(*) FILTER ($is_complete) AS complete_records
FROM (SELECT DISTINCT file_path FROM report_csv_lines) LEFT JOIN files USING (file_path)
LEFT JOIN parsed USING (file_path)
GROUP BY ALL
