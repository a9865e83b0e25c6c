-- Street totals of the rows of `located`, per window and `area`.
SELECT window_start, area, street, count(*) AS event_count, sum(severity) AS load, min(event_id) AS first_event_id
FROM located
GROUP BY ALL
