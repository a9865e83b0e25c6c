WITH tiled AS (
    SELECT tile_cells, cell_x // tile_cells AS tile_x, cell_y // tile_cells AS tile_y, street, severity,
        sum(severity) OVER (PARTITION BY tile_cells, tile_x, tile_y, street) AS street_sum
    FROM ($located_reports), (VALUES (1), (5), (25)) zooms(tile_cells)
)
SELECT tile_cells, tile_x, tile_y, count(*) AS reports, count(DISTINCT street) AS streets,
    avg(severity) AS avg_severity,
    first(street ORDER BY street_sum DESC, street) AS top_street
FROM tiled
GROUP BY ALL
