SELECT street AS Street, severity AS Severity, start_lat AS Start_Lat, start_lng AS Start_Lng,
    visibility_mi AS Visibility
FROM ($drop_incomplete)
