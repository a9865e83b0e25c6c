WITH banded AS (
    SELECT street, severity, severity - avg(severity) OVER (PARTITION BY street) AS excess,
        CASE
            WHEN isfinite(visibility_mi) IS NOT TRUE OR visibility_mi < 0 THEN 'unknown'
            WHEN visibility_mi < 1 THEN 'under_1'
            WHEN visibility_mi < 3 THEN '1_to_3'
            WHEN visibility_mi < 10 THEN '3_to_10'
            ELSE '10_plus'
        END AS band
    FROM ($training_reports)
)
SELECT band, count(*) AS reports, count(DISTINCT street) AS streets, avg(severity) AS avg_severity,
    avg(excess) AS avg_excess
FROM banded
GROUP BY band
