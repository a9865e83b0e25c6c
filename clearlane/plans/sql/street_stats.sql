SELECT street, avg_severity, vehicle_count FROM ($street_features)
