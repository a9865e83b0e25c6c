SELECT street, severity FROM ($training_reports)
