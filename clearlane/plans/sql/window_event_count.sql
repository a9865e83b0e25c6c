SELECT window_start, bucket, events FROM ($metrics_report_blocks)
