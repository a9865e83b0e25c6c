SELECT report_id, street, severity FROM ($training_reports) WHERE md5('42:' || report_id) < '1999999a'
