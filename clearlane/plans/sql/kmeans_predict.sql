SELECT window_start, bucket, street, scaled_load, cluster_id FROM ($event_decisions)
