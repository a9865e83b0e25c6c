SELECT window_start, bucket, street, load FROM ($rank_streets_by_load)
