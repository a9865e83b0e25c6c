WITH delivered AS ($event_decisions),
clean AS (WITH feed AS (SELECT DISTINCT * FROM traffic_events) FROM ($feed_decisions))
SELECT window_start, bucket, street, d.event_count - c.event_count AS extra_rows,
    d.load, c.load AS clean_load, d.level, c.level AS clean_level,
    d.alternative_1 IS DISTINCT FROM c.alternative_1 OR d.alternative_2 IS DISTINCT
    FROM c.alternative_2 AS advice_changed
FROM delivered d JOIN clean c USING (window_start, bucket, street)
WHERE extra_rows > 0 OR advice_changed
