SELECT file_path, records, complete_records AS published FROM ($csv_file_audit) WHERE status <> 'ignored'
