WITH has AS (
    SELECT city, street IS NOT NULL AS street, isfinite(severity) IS TRUE AS severity,
        (isfinite(start_lat) AND isfinite(start_lng)) IS TRUE AS place, isfinite(visibility_mi) IS TRUE AS visibility
    FROM congestion_reports
)
SELECT city, count(*) AS reports,
    count(*) FILTER (NOT street) AS no_street,
    count(*) FILTER (NOT severity) AS no_severity,
    count(*) FILTER (NOT place) AS no_position,
    count(*) FILTER (NOT visibility) AS no_visibility,
    count(*) FILTER (street AND severity) AS training_rows,
    count(*) FILTER (street AND severity AND place AND visibility) AS ingest_rows,
    count(*) FILTER (street AND severity AND place AND NOT visibility) AS lost_to_visibility
FROM has
GROUP BY city
