SELECT bucket, street, window_start, load, level, alternative_1, alternative_2,
    max(window_start) FILTER (level = 'HIGH') OVER history AS last_high_at, count(*) OVER history AS windows_seen
FROM ($event_decisions)
WINDOW history AS (PARTITION BY bucket, street)
QUALIFY window_start = max(window_start) OVER history
