WITH timed AS (SELECT *, timezone('UTC', start_time) AS utc FROM ($training_reports) WHERE start_time IS NOT NULL)
SELECT street, isodow(utc)::INTEGER AS weekday, hour(utc)::INTEGER AS hour, count(*) AS reports,
    count(DISTINCT utc::DATE) AS active_days, avg(severity) AS avg_severity, $long_run_load AS traffic_load,
    count(*) / sum(count(*)) OVER (PARTITION BY street) AS report_share
FROM timed
GROUP BY 1, 2, 3
