SELECT street, count(*) AS vehicle_count, avg(severity) AS avg_severity, $long_run_load AS traffic_load,
    count(*) FILTER (origin = 'csv') AS new_reports,
    CASE WHEN min(origin) = 'csv' THEN 'inserted' WHEN max(origin) = 'csv' THEN 'updated' ELSE 'unchanged' END AS change
FROM ($training_rows_by_origin)
GROUP BY street
