SELECT file_path, nullif(array_to_string(
    [name FOR name IN ['Street', 'Severity', 'Start_Lat', 'Start_Lng', 'Visibility(mi)']
        IF NOT list_contains(fields, name)],
    ','), '') AS missing_columns
FROM ($csv_fields)
WHERE is_header
