SELECT window_start, bucket, unique_roads FROM ($metrics_report_blocks)
