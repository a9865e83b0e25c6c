WITH cells AS (SELECT *, level AS name FROM ($cell_levels) WHERE level = 'HIGH')
SELECT cell_x, cell_y, load, least_x AS zone_x, least_y AS zone_y,
    count(*) OVER same_zone AS zone_cells, sum(reports) OVER same_zone::BIGINT AS zone_reports
FROM cells JOIN ($least_connected_cells) USING (cell_x, cell_y)
WINDOW same_zone AS (PARTITION BY least_x, least_y)
