-- The rows of `feed` that can be scored.
SELECT * FROM feed WHERE street IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND isfinite(severity)
