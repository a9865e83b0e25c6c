WITH hourly AS (
    SELECT time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start, street,
        count(DISTINCT window_start) AS high_windows, sum(load) AS high_load, max(load) AS peak_load
    FROM ($event_decisions)
    WHERE level = 'HIGH'
    GROUP BY ALL
)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY high_windows DESC, high_load DESC, street)::INTEGER AS place,
    street, high_windows, high_load, peak_load
FROM hourly
QUALIFY place <= 10
