WITH located AS (SELECT *, [cell_x, cell_y] AS area FROM ($located_events)),
loads AS ($area_totals),
levels AS ($current_levels)
SELECT window_start, area[1] AS cell_x, area[2] AS cell_y, street, load, scaled_load, level, alternative_1,
    alternative_2
FROM ($advised_levels)
