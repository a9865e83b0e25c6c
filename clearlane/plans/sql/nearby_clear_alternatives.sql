WITH congested AS (SELECT window_start, cell_x, cell_y, street, load
    FROM ($local_reroute_decisions) WHERE level = 'HIGH'),
loads AS (
    SELECT c.window_start, c.cell_x, c.cell_y, c.street, e.street AS other, sum(severity) AS load,
        min(event_id) AS first_id
    FROM congested c
    JOIN ($located_events) e ON e.window_start = c.window_start AND e.street <> c.street
        AND abs(e.cell_x - c.cell_x) <= 1 AND abs(e.cell_y - c.cell_y) <= 1
    GROUP BY ALL
),
clear AS (
    SELECT window_start, cell_x, cell_y, street, list(other ORDER BY load, first_id) AS queue
    FROM ($current_levels)
    WHERE level <> 'HIGH'
    GROUP BY ALL
)
SELECT congested.*, coalesce(len(queue), 0) AS candidates, queue[1] AS alternative_1, queue[2] AS alternative_2
FROM congested LEFT JOIN clear USING (window_start, cell_x, cell_y, street)
