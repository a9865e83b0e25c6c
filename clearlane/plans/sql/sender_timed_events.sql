-- The events with the sender's time in place of their arrival time, and whether they came late.
SELECT * REPLACE (coalesce(sent_at, arrived_at) AS arrived_at),
    traffic_events.arrived_at
        >= time_bucket(INTERVAL 10 SECOND, coalesce(sent_at, traffic_events.arrived_at)) + INTERVAL 40 SECOND AS late
FROM traffic_events
