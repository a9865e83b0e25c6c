WITH feed AS (FROM traffic_events),
kept AS (
    FROM ($usable_feed)
    WHERE try_cast(trunc(lat / 0.01) AS INTEGER) IS NOT NULL AND try_cast(trunc(lon / 0.01) AS INTEGER) IS NOT NULL
),
placed AS (
    SELECT grid_millidegrees, bucket_count, street, trunc(lat / size)::BIGINT AS cell_x,
        trunc(lon / size)::BIGINT AS cell_y
    FROM kept, (VALUES (10, 0.01), (20, 0.02), (50, 0.05)) grids(grid_millidegrees, size),
        (VALUES (3), (12), (48)) counts(bucket_count)
)
SELECT grid_millidegrees, bucket_count, ($cell_hash % bucket_count)::INTEGER AS bucket, count(*) AS events,
    count(DISTINCT (cell_x, cell_y)) AS cells, count(DISTINCT street) AS streets,
    count(*) * bucket_count / (SELECT count(*) FROM kept) AS skew
FROM placed
GROUP BY 1, 2, 3
