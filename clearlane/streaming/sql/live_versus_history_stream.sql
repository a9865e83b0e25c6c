WITH feed AS (FROM traffic_events),
live AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, arrived_at) AS minute_start, street,
        count(*) AS event_count, avg(severity) AS live_severity
    FROM ($usable_feed)
    GROUP BY ALL
),
history AS (
    SELECT street, count(*) AS reports, avg(severity) AS usual_severity,
        if(count(DISTINCT severity) > 1, stddev_pop(severity), NULL) AS spread
    FROM ($training_reports)
    GROUP BY street
)
SELECT live.*, coalesce(reports, 0) AS past_reports, usual_severity,
    (live_severity - usual_severity) / spread AS deviation
FROM live LEFT JOIN history USING (street)
