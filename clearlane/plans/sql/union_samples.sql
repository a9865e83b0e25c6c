FROM ($training_rows_by_origin) WHERE md5(concat('42:', report_ref)) < '1999999a'
