-- The metrics of each pane of `feed`.
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, bucket,
    count(*) AS events, count(DISTINCT street) AS unique_roads, count(*) / 10 AS throughput
FROM ($located_feed)
GROUP BY ALL
