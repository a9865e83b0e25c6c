SELECT 'archive' AS origin, report_id::VARCHAR AS report_ref, street, severity FROM ($training_reports)
UNION ALL
SELECT 'csv', report_ref, street, severity FROM ($csv_scan) WHERE street IS NOT NULL AND severity IS NOT NULL
