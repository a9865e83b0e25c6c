SELECT street, severity, start_lat, start_lng, visibility_mi AS visibility FROM ($csv_scan) WHERE $is_complete
