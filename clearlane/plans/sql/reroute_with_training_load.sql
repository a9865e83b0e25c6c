WITH by_sum AS ($event_decisions),
loads AS (
    SELECT window_start, area, street, first_event_id, level AS sum_level,
        pow(load / event_count, 2) * ln(1 + event_count) AS load
    FROM by_sum
),
levels AS ($current_levels)
SELECT window_start, area AS bucket, street, load, scaled_load, level, sum_level, alternative_1, alternative_2
FROM ($advised_levels)
