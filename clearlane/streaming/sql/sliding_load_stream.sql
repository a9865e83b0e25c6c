WITH loads AS (
    SELECT window_start - to_seconds(10 * back) AS opens, bucket, street, count(*) AS event_count,
        sum(severity) / 6 AS load
    FROM ($located_events), range(6) steps(back)
    GROUP BY ALL
)
SELECT opens AS window_start, opens + INTERVAL 60 SECOND AS window_end, bucket, street, event_count,
    load AS mean_load, level
FROM ($current_levels)
