WITH loads AS (
    SELECT *, bucket AS area, coalesce((
        SELECT arg_max(model_name, released_at)
        FROM model_releases
        WHERE released_at <= window_start AND model_name IN (SELECT model_name FROM congestion_models)
    ), 'current') AS model_name
    FROM ($rank_streets_by_load)
),
levels AS (FROM loads JOIN ($model_levels) USING (model_name, load))
SELECT window_start, bucket, street, model_name, load, scaled_load, level, alternative_1, alternative_2
FROM ($advised_levels)
