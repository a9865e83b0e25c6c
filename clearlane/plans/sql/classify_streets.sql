WITH loads AS (SELECT street, traffic_load AS load FROM ($street_features))
SELECT model_name, street, load AS traffic_load, scaled_load, cluster_id, level
FROM loads JOIN ($model_levels) USING (load)
