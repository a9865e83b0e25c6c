SELECT DISTINCT cell_x, cell_y, bucket FROM ($located_events)
