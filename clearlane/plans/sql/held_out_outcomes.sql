WITH decisions AS ($event_decisions),
held_out AS (
    SELECT window_start
    FROM (SELECT DISTINCT window_start FROM decisions WHERE window_start < (SELECT max(window_start) FROM decisions))
    QUALIFY row_number() OVER (ORDER BY window_start) > 4 * count(*) OVER () // 5
)
SELECT a.window_start, a.bucket, a.street, b.level IS NOT DISTINCT FROM 'HIGH' AS went_high
FROM decisions a JOIN held_out USING (window_start)
LEFT JOIN decisions b ON b.window_start = a.window_end AND b.bucket = a.bucket AND b.street = a.street
