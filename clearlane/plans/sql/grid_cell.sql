SELECT event_id, lat, lon, cell_x, cell_y FROM ($located_events)
