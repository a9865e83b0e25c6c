WITH loads AS (SELECT cell_x, cell_y, count(*) AS reports, $long_run_load AS load FROM ($located_reports) GROUP BY ALL)
FROM ($current_levels)
