SELECT window_start, bucket, street, cluster_id, level FROM ($event_decisions)
