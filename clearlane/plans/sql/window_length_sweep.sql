WITH loads AS (
    SELECT window_seconds, time_bucket(to_seconds(window_seconds), arrived_at) AS opens, bucket, street,
        sum(severity) AS load
    FROM ($located_events), (VALUES (5), (10), (30), (60), (120)) lengths(window_seconds)
    GROUP BY ALL
)
SELECT window_seconds, bucket, count(DISTINCT opens) AS panes, count(*) AS decisions,
    count(*) FILTER (level = 'LOW') AS low_decisions,
    count(*) FILTER (level = 'MEDIUM') AS medium_decisions,
    count(*) FILTER (level = 'HIGH') AS high_decisions,
    count(DISTINCT street) FILTER (level = 'HIGH') AS high_streets
FROM ($current_levels)
GROUP BY ALL
