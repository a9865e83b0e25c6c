WITH offsets AS (
    SELECT topic_shard, topic_offset, min(arrived_at) AS earliest, max(arrived_at) AS latest
    FROM traffic_messages GROUP BY ALL
)
SELECT topic_shard, lag(topic_offset) OVER shard + 1 AS first_missing, topic_offset - 1 AS last_missing,
    topic_offset - 1 - lag(topic_offset) OVER shard AS missing, lag(latest) OVER shard AS last_seen_at,
        earliest AS resumed_at
FROM offsets
WINDOW shard AS (PARTITION BY topic_shard ORDER BY topic_offset)
QUALIFY missing > 0
