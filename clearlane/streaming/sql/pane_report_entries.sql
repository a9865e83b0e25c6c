-- The entries of the live report in each pane's order, with '#' for the measured latency.
WITH feed AS ($normalize_events)
SELECT window_start, bucket,
    (row_number() OVER (PARTITION BY window_start, bucket ORDER BY first_event_id))::INTEGER AS position,
    'decision' AS kind, $decision_line AS entry
FROM ($feed_decisions)
UNION ALL
SELECT window_start, bucket, (unique_roads + 1)::INTEGER, 'metrics',
    replace($metrics_block, '   Throughput', '   Processing Latency : # sec' || chr(10) || '   Throughput')
FROM ($feed_metrics)
