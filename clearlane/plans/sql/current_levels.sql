-- The rows of `loads` with the verdict of the model in service.
SELECT loads.*, scaled_load, cluster_id, level FROM loads JOIN ($model_levels) USING (load) WHERE model_name = 'current'
