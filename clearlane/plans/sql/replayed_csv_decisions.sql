WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY file_path, line_no) - 1 AS event_id
    FROM ($csv_scan) JOIN ($csv_files) USING (file_path)
    WHERE missing_columns IS NULL
),
feed AS (
    SELECT event_id, to_timestamp(1704067200 + 5 * (event_id // 20)) AS arrived_at,
        street, start_lat AS lat, start_lng AS lon, severity
    FROM numbered
    WHERE $is_complete
)
FROM ($decision_table)
