SELECT street, traffic_load, level FROM ($classify_streets) WHERE model_name = 'current'
