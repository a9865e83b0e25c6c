SELECT window_start, bucket, street, scaled_load,
    row_number() OVER (PARTITION BY window_start, bucket ORDER BY load, first_event_id)::INTEGER AS load_rank
FROM ($event_decisions)
