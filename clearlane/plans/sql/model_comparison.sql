WITH decisions AS ($event_decisions), loads AS (FROM decisions)
SELECT model_name, loads.level AS current_level, other.level AS other_level, count(*) AS decisions,
    count(DISTINCT street) AS streets, count(*) / (SELECT count(*) FROM loads) AS share
FROM loads JOIN ($model_levels) other USING (load)
WHERE model_name <> 'current'
GROUP BY 1, 2, 3
