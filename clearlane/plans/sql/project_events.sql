SELECT street, severity, start_lat, start_lng, visibility_mi FROM congestion_reports
