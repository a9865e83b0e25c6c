WITH decisions AS ($event_decisions),
congested AS (
    SELECT *, row_number() OVER (PARTITION BY window_start, bucket ORDER BY load DESC, first_event_id) - 1 AS turn
    FROM decisions
    WHERE level = 'HIGH'
),
clear AS (
    SELECT window_start, bucket, list({'street': street, 'load': load} ORDER BY load, first_event_id) AS queue
    FROM decisions
    WHERE level <> 'HIGH'
    GROUP BY ALL
)
SELECT window_start, bucket, street, load,
    queue[turn % len(queue) + 1].street AS alternative, queue[turn % len(queue) + 1].load AS alternative_load
FROM congested LEFT JOIN clear USING (window_start, bucket)
