WITH kept AS ($training_reports) FROM ($standardized_loads)
