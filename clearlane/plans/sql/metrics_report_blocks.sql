WITH feed AS (FROM traffic_events)
SELECT window_start, bucket, events, unique_roads, throughput, $metrics_block AS block FROM ($feed_metrics)
