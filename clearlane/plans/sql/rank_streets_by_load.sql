SELECT window_start, bucket, street, count(*) AS event_count, sum(severity) AS load, min(event_id) AS first_event_id,
    row_number() OVER (PARTITION BY window_start, bucket ORDER BY sum(severity), min(event_id))::INTEGER AS load_rank
FROM ($located_events)
GROUP BY window_start, bucket, street
