SELECT unnest(string_split(entry, chr(10))) AS line FROM ($pane_report_entries)
