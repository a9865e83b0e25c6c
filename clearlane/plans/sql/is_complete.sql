(street IS NOT NULL AND isfinite(severity) AND isfinite(start_lat) AND isfinite(start_lng) AND isfinite(visibility_mi))
