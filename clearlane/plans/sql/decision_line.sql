-- The text of a decision row.
printf('[Bucket-%d] %s %s | %s | Load=%.2f',
    bucket, CASE level WHEN 'HIGH' THEN '🚨' WHEN 'MEDIUM' THEN '⚠️' ELSE '🟢' END, level, street, scaled_load)
|| if(level = 'HIGH', ' | Reroute → ' || concat_ws(', ', alternative_1, alternative_2), '')
