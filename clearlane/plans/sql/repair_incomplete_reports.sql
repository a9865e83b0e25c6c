WITH reports AS (
    SELECT * REPLACE (if(isfinite(visibility_mi), visibility_mi, NULL) AS visibility_mi) FROM congestion_reports
),
placed AS MATERIALIZED (
    SELECT report_id, street, radians(start_lat) AS lat, radians(start_lng) AS lon
    FROM reports
    WHERE abs(start_lat) <= 90 AND abs(start_lng) <= 180
),
streets AS (
    SELECT gap.report_id, donor.report_id AS street_from, donor.street AS given_street,
        round(2 * 6371e6 * asin(sqrt(least(1,
            sin((donor.lat - gap.lat) / 2) ** 2 + cos(gap.lat) * cos(donor.lat) * sin((donor.lon - gap.lon) / 2) ** 2
        )))) AS millimetres
    FROM placed gap, placed donor
    WHERE gap.street IS NULL AND donor.street IS NOT NULL AND millimetres <= 100000
    QUALIFY row_number() OVER (PARTITION BY gap.report_id ORDER BY millimetres, donor.report_id) = 1
),
readings AS (
    SELECT gap.report_id, donor.report_id AS visibility_from, donor.visibility_mi AS given_visibility
    FROM reports gap JOIN reports donor USING (city)
    WHERE gap.visibility_mi IS NULL AND donor.visibility_mi IS NOT NULL
        AND epoch_us(gap.start_time) - epoch_us(donor.start_time) BETWEEN 0 AND 3600000000
    QUALIFY row_number() OVER (PARTITION BY gap.report_id ORDER BY donor.start_time DESC, donor.report_id) = 1
),
filled AS (
    SELECT * REPLACE (
        coalesce(street, given_street) AS street, coalesce(visibility_mi, given_visibility) AS visibility_mi
    )
    FROM reports LEFT JOIN streets USING (report_id) LEFT JOIN readings USING (report_id)
)
SELECT report_id, street, visibility_mi, street_from, visibility_from,
    CASE WHEN ($is_complete) IS NOT TRUE THEN 'incomplete'
        WHEN coalesce(street_from, visibility_from) IS NOT NULL THEN 'repaired'
        ELSE 'complete' END AS status
FROM filled
