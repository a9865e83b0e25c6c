SELECT window_start, bucket, timezone('UTC', window_start)::VARCHAR AS start_text,
    timezone('UTC', window_start + INTERVAL 10 SECOND)::VARCHAR AS end_text
FROM ($metrics_report_blocks)
