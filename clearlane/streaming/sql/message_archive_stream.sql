SELECT DISTINCT message_id, timezone('UTC', arrived_at)::DATE AS arrival_date, arrived_at, sent_at, street, lat, lon,
    severity
FROM ($decoded_messages)
WHERE valid
QUALIFY sent_at IS NULL OR message_id = min(message_id) OVER (PARTITION BY payload, sent_at)
