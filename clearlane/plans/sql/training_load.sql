SELECT street, traffic_load FROM ($street_features)
