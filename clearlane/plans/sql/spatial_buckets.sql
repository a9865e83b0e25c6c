SELECT event_id, cell_x, cell_y, bucket FROM ($located_events)
