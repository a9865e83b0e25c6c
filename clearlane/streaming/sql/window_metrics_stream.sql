WITH feed AS ($normalize_events) FROM ($feed_metrics)
