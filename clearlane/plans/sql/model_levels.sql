-- Each distinct load in `loads` as every stored model sees it.
WITH scalers AS (
    SELECT model_name, coalesce(scaler_mean, 0) AS mean, coalesce(nullif(scaler_scale, 0), 1) AS scale
    FROM congestion_models
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cluster_id) = 1
)
SELECT model_name, load, (load - mean) / scale AS scaled_load, cluster_id, centroid,
    CASE WHEN cluster_label IN ('HIGH', 'MEDIUM') THEN cluster_label ELSE 'LOW' END AS level
FROM (SELECT DISTINCT load FROM loads), scalers JOIN congestion_models USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name, load ORDER BY abs((load - mean) / scale - centroid), cluster_id) = 1
