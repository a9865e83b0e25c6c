-- The street features of the rows of `kept`.
WITH streets AS (
    SELECT street, count(*) AS vehicle_count, avg(severity) AS avg_severity, $long_run_load AS traffic_load
    FROM kept
    GROUP BY street
)
SELECT *, avg(traffic_load) OVER () AS scaler_mean,
    coalesce(nullif(stddev_pop(traffic_load) OVER (), 0), 1) AS scaler_scale,
    (traffic_load - scaler_mean) / scaler_scale AS scaled_load
FROM streets
