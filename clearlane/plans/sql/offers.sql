-- One row per alternative in `decisions`.
SELECT window_start, bucket, street, choice::INTEGER AS choice, [alternative_1, alternative_2][choice] AS alternative
FROM decisions, range(1, 3) choices(choice)
WHERE alternative IS NOT NULL
