WITH decisions AS ($event_decisions),
loads AS (
    SELECT window_start, street, sum(load) AS load,
        list(level ORDER BY list_position(['LOW', 'MEDIUM', 'HIGH'], level)) AS own
    FROM decisions
    GROUP BY ALL
)
SELECT window_start, street, len(own)::INTEGER AS buckets, load AS total_load,
    own[1] AS lowest_level, own[-1] AS highest_level, level AS merged_level
FROM ($current_levels)
WHERE NOT list_has_all([level], own)
