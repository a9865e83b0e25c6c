SELECT window_start, bucket, street, event_count, load AS severity_sum, first_event_id FROM ($rank_streets_by_load)
