WITH feed AS ($normalize_events) FROM ($decision_table)
