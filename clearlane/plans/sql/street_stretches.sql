WITH named AS (SELECT *, street AS name FROM ($located_reports)),
    cells AS (SELECT DISTINCT name, cell_x, cell_y FROM named)
SELECT street, least_x AS stretch_x, least_y AS stretch_y, count(DISTINCT (cell_x, cell_y)) AS cells,
    count(*) AS reports,
    $long_run_load AS traffic_load, count(*) OVER (PARTITION BY street) AS street_stretches
FROM named JOIN ($least_connected_cells) USING (name, cell_x, cell_y)
GROUP BY street, least_x, least_y
