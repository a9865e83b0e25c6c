-- The columns of the decision table, for the rows of `feed`.
SELECT window_start, window_end, bucket, street, load, scaled_load, cluster_id, level, alternative_1, alternative_2
FROM ($feed_decisions)
