WITH feed AS (FROM traffic_events) FROM ($feed_decisions)
