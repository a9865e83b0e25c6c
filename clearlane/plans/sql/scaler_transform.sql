SELECT street, traffic_load, scaled_load FROM ($classify_streets) WHERE model_name = 'current'
