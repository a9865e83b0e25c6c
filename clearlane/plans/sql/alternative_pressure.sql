WITH decisions AS ($event_decisions),
offers AS (SELECT *, count(*) OVER (PARTITION BY window_start, bucket, alternative) AS in_pane FROM ($offers))
SELECT alternative AS street, count(*) AS offers, count(*) FILTER (choice = 1) AS first_choice_offers,
    count(DISTINCT o.street) AS source_streets, count(DISTINCT (o.window_start, o.bucket)) AS panes,
    max(in_pane) AS peak_offers, count(*) FILTER (d.level = 'HIGH') AS offers_while_high
FROM offers o JOIN decisions d ON d.window_start = o.window_start AND d.bucket = o.bucket AND d.street = o.alternative
GROUP BY alternative
