-- Each of the `words` of `worded`, with its number from 0 and the two that follow it.
SELECT *, lead(word) OVER in_order AS second, lead(word, 2) OVER in_order AS third
FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
