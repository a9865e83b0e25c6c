WITH feed AS (FROM ($sender_timed_events) WHERE NOT late)
SELECT window_start, bucket, street, count(*) AS event_count, sum(severity) AS severity_sum,
    min(event_id) AS first_event_id
FROM ($located_feed)
GROUP BY ALL
