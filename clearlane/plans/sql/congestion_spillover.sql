WITH congested AS (
    SELECT epoch(window_start) AS t, cell_x, cell_y, street FROM ($local_reroute_decisions) WHERE level = 'HIGH'
),
onsets AS (FROM congested EXCEPT SELECT t + 10, cell_x, cell_y, street FROM congested),
cases AS (
    SELECT a.street AS from_street, b.street AS to_street, min(b.t - a.t) AS wait
    FROM onsets a
    JOIN onsets b ON b.t BETWEEN a.t + 10 AND a.t + 60 AND b.street <> a.street
        AND abs(b.cell_x - a.cell_x) <= 1 AND abs(b.cell_y - a.cell_y) <= 1
    GROUP BY a.t, a.cell_x, a.cell_y, a.street, b.street
)
SELECT from_street, to_street, (SELECT count(*) FROM onsets WHERE street = from_street) AS from_onsets,
    count(*) AS followed, avg(wait) AS mean_lag_seconds
FROM cases
GROUP BY from_street, to_street
