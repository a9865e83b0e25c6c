SELECT window_start, bucket, block FROM ($metrics_report_blocks)
