SELECT window_start, bucket, throughput FROM ($metrics_report_blocks)
