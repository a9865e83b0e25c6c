WITH decisions AS (
    FROM ($event_decisions)
    JOIN (SELECT DISTINCT event_id AS first_event_id, lat, lon FROM traffic_events) USING (first_event_id)
),
offers AS ($offers)
SELECT o.*, b.level AS alternative_level, later.level AS alternative_next_level,
    2 * 6371 * asin(sqrt(greatest(0, least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS distance_km
FROM offers o
JOIN decisions a USING (window_start, bucket, street)
JOIN decisions b ON b.window_start = o.window_start AND b.bucket = o.bucket AND b.street = o.alternative
LEFT JOIN decisions later ON later.window_start = b.window_end AND later.bucket = b.bucket AND later.street = b.street
