SELECT * FROM congestion_reports WHERE street IS NOT NULL AND isfinite(severity)
