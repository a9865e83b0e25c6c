WITH decisions AS ($event_decisions),
marked AS (
    SELECT *, lag(window_start, 2) OVER in_order = window_start - INTERVAL 20 SECOND AS third_in_a_row,
        lag(window_start) OVER in_order < window_start - INTERVAL 30 SECOND AS after_calm
    FROM decisions
    WHERE level = 'HIGH'
    WINDOW in_order AS (PARTITION BY bucket, street ORDER BY window_start)
),
spells AS (
    SELECT *, count(*) FILTER (after_calm) OVER (PARTITION BY bucket, street ORDER BY window_start) AS spell FROM marked
),
alerted AS (
    SELECT *, min(window_end) FILTER (third_in_a_row) OVER (PARTITION BY bucket, street, spell) AS raised_at
    FROM spells
    QUALIFY window_start >= raised_at - INTERVAL 30 SECOND
),
alerts AS (
    SELECT bucket, street, raised_at, max(window_end) + INTERVAL 30 SECOND AS calm_at,
        count(*) AS high_windows, max(load) AS peak_load
    FROM alerted
    GROUP BY ALL
)
SELECT bucket, street, raised_at, if(calm_at <= (SELECT max(window_end) FROM decisions), calm_at, NULL) AS cleared_at,
    high_windows, peak_load
FROM alerts
