SELECT report_id, seq, to_timestamp(1704067200 + 5 * (seq // 20)) AS arrived_at,
    street, start_lat AS lat, start_lng AS lon, severity
FROM (SELECT *, row_number() OVER (ORDER BY report_id) - 1 AS seq FROM congestion_reports)
WHERE $is_complete
