-- The usable rows of `feed` with their cell, bucket and 10-second window.
WITH cells AS (
    SELECT *, try_cast(trunc(lat / 0.02) AS INTEGER)::BIGINT AS cell_x,
        try_cast(trunc(lon / 0.02) AS INTEGER)::BIGINT AS cell_y
    FROM ($usable_feed)
)
SELECT *, ($cell_hash % 3)::INTEGER AS bucket, time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start
FROM cells
WHERE cell_x IS NOT NULL AND cell_y IS NOT NULL
