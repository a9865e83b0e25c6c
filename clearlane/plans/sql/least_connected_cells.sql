-- For each row of `cells`, the least cell that touching cells with the same `name` lead to.
WITH RECURSIVE reached AS (
    SELECT name, cell_x, cell_y, [cell_x, cell_y] AS origin FROM cells
    UNION
    SELECT c.name, c.cell_x, c.cell_y, origin
    FROM reached r JOIN cells c ON c.name = r.name AND abs(c.cell_x - r.cell_x) <= 1 AND abs(c.cell_y - r.cell_y) <= 1
)
SELECT name, cell_x, cell_y, min(origin)[1] AS least_x, min(origin)[2] AS least_y FROM reached GROUP BY ALL
