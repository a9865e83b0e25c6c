-- The decisions for the rows of `feed`, per window and bucket.
WITH located AS (SELECT *, bucket AS area FROM ($located_feed)), loads AS ($area_totals), levels AS ($current_levels)
SELECT *, area AS bucket, window_start + INTERVAL 10 SECOND AS window_end FROM ($advised_levels)
