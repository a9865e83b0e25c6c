WITH timed AS ($sender_timed_events),
earlier AS (WITH feed AS (FROM timed WHERE NOT late) FROM ($feed_decisions)),
restated AS (WITH feed AS (FROM timed) FROM ($feed_decisions))
SELECT window_start, bucket, street, r.load, r.level, r.alternative_1, r.alternative_2, e.level AS earlier_level,
    CASE
        WHEN e.level IS NULL THEN 'inserted'
        WHEN r.load <> e.load
            OR r.alternative_1 IS DISTINCT FROM e.alternative_1
            OR r.alternative_2 IS DISTINCT FROM e.alternative_2 THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM restated r LEFT JOIN earlier e USING (window_start, bucket, street)
