FROM ($decision_report_lines)
