SELECT report_id, street, severity, md5('42:' || report_id) AS draw
FROM ($training_reports)
ORDER BY draw, report_id
LIMIT 50000
