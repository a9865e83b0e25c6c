WITH whole AS ($street_features), part AS (WITH kept AS ($sample_fraction) FROM ($standardized_loads))
SELECT street, whole.vehicle_count AS reports, coalesce(part.vehicle_count, 0) AS sampled_reports,
    whole.scaled_load AS full_scaled, part.scaled_load AS sample_scaled, part.scaled_load - whole.scaled_load AS shift
FROM whole LEFT JOIN part USING (street)
