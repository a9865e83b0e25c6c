WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END::JSON AS body FROM traffic_messages
),
parsed AS (
    SELECT *, [$finite_decimal FOR t IN [body ->> 'Start_Lat', body ->> 'Start_Lng', body ->> 'Severity']] AS numbers
    FROM objects
),
judged AS (SELECT *, coalesce(json_type(body, 'Street') = 'VARCHAR' AND list_count(numbers) = 3, false) AS valid
    FROM parsed)
SELECT * EXCLUDE (body, numbers), if(valid, body ->> 'Street', NULL) AS street,
    if(valid, numbers[1], NULL) AS lat, if(valid, numbers[2], NULL) AS lon, if(valid, numbers[3], NULL) AS severity
FROM judged
