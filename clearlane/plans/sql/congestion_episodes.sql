WITH congested AS (
    SELECT *, epoch(window_start) - 10 * row_number() OVER (PARTITION BY bucket, street ORDER BY window_start) AS run
    FROM ($event_decisions)
    WHERE level = 'HIGH'
)
SELECT bucket, street, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
    sum(load) AS total_load, max(load) AS peak_load, first(window_start ORDER BY load DESC, window_start) AS peak_at
FROM congested
GROUP BY bucket, street, run
