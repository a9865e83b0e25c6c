SELECT window_start, bucket, event_id, street, severity FROM ($located_events)
