SELECT time_bucket(INTERVAL 1 MINUTE, arrived_at) AS minute_start, topic_shard, count(*) AS messages,
    count(*) - count(DISTINCT message_id) AS redelivered, count(*) FILTER (NOT valid) AS invalid,
    max(epoch_us(arrived_at) - epoch_us(sent_at)) / 1e6 AS max_delay
FROM ($decoded_messages)
GROUP BY ALL
