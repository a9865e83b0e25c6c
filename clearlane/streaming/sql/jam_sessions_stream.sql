WITH marked AS (
    SELECT *, arrived_at > lag(arrived_at) OVER in_order + INTERVAL 30 SECOND AS starts_anew
    FROM ($located_events)
    WINDOW in_order AS (PARTITION BY street, cell_x, cell_y ORDER BY arrived_at)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY street, cell_x, cell_y ORDER BY arrived_at) AS burst
    FROM marked
)
SELECT street, cell_x, cell_y, min(arrived_at) AS first_at, max(arrived_at) AS last_at,
    count(*) AS event_count, sum(severity) AS severity_sum, max(severity) AS max_severity
FROM numbered
GROUP BY street, cell_x, cell_y, burst
