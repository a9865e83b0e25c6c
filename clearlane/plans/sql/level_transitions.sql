WITH decisions AS ($event_decisions),
counted AS (
    SELECT a.bucket, a.level AS from_level, coalesce(b.level, 'ABSENT') AS to_level, count(*) AS transitions
    FROM decisions a
    LEFT JOIN decisions b ON b.window_start = a.window_end AND b.bucket = a.bucket AND b.street = a.street
    WHERE a.window_start < (SELECT max(window_start) FROM decisions)
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY bucket, from_level) AS share FROM counted
