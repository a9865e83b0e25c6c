SELECT window_start, bucket, street, alternative_1, alternative_2 FROM ($event_decisions) WHERE level = 'HIGH'
