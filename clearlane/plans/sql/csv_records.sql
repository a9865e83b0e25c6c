SELECT * EXCLUDE (line_no) FROM ($csv_scan)
