WITH loads AS (
    SELECT date_trunc('month', timezone('UTC', start_time))::DATE AS month, street, $long_run_load AS load
    FROM ($training_reports)
    WHERE start_time IS NOT NULL
    GROUP BY ALL
),
levels AS ($current_levels)
SELECT l.month, count(*) AS streets, avg(l.scaled_load) AS mean_scaled, stddev_pop(l.scaled_load) AS sd_scaled,
    count(*) FILTER (l.level = 'HIGH') AS high_streets,
    count(earlier.level) AS returning_streets,
    count(*) FILTER (l.level <> earlier.level) AS changed_streets
FROM levels l LEFT JOIN levels earlier ON earlier.street = l.street AND earlier.month + INTERVAL 1 MONTH = l.month
GROUP BY l.month
