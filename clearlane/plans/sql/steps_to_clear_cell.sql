WITH RECURSIVE cells AS ($cell_levels),
ways(cell_x, cell_y, steps, goal) USING KEY (cell_x, cell_y) AS (
    SELECT cell_x, cell_y, 0, [cell_x, cell_y] FROM cells WHERE level = 'LOW'
    UNION ALL
    SELECT c.cell_x, c.cell_y, min(w.steps) + 1, min(w.goal)
    FROM ways w JOIN cells c ON abs(c.cell_x - w.cell_x) <= 1 AND abs(c.cell_y - w.cell_y) <= 1
    WHERE NOT EXISTS (FROM recurring.ways known WHERE known.cell_x = c.cell_x AND known.cell_y = c.cell_y)
    GROUP BY c.cell_x, c.cell_y
)
SELECT cell_x, cell_y, level, steps, goal[1] AS clear_x, goal[2] AS clear_y
FROM cells LEFT JOIN ways USING (cell_x, cell_y)
WHERE level <> 'LOW'
