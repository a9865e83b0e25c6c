-- The rows of `levels` with the alternatives from their window and `area`.
SELECT levels.*,
    if(level = 'HIGH', list_filter(queue, lambda other: other <> street)[1], NULL) AS alternative_1,
    if(level = 'HIGH', list_filter(queue, lambda other: other <> street)[2], NULL) AS alternative_2
FROM levels
JOIN (SELECT window_start, area, list(street ORDER BY load, first_event_id) AS queue FROM levels GROUP BY ALL)
USING (window_start, area)
