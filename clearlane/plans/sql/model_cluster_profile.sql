WITH loads AS (SELECT load FROM ($rank_streets_by_load)),
assigned AS (SELECT model_name, cluster_id, load, scaled_load FROM loads JOIN ($model_levels) USING (load))
SELECT model_name, cluster_id,
    row_number() OVER (PARTITION BY model_name ORDER BY centroid, cluster_id)::INTEGER AS centroid_rank,
    CASE WHEN cluster_label IN ('HIGH', 'MEDIUM') THEN cluster_label ELSE 'LOW' END AS level,
    count(load) AS decisions, min(load) AS min_load, max(load) AS max_load,
    avg(pow(scaled_load - centroid, 2)) AS mean_squared_distance
FROM congestion_models LEFT JOIN assigned USING (model_name, cluster_id)
GROUP BY model_name, cluster_id, centroid, cluster_label
