SELECT *, try_cast(trunc(start_lat / 0.02) AS INTEGER)::BIGINT AS cell_x,
    try_cast(trunc(start_lng / 0.02) AS INTEGER)::BIGINT AS cell_y
FROM ($training_reports)
WHERE cell_x IS NOT NULL AND cell_y IS NOT NULL
