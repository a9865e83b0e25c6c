-- Where the words of the three base phrases stand in a row.
WITH worded AS (
    SELECT doc_id, regexp_extract_all($lower_case_text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
places AS (
    SELECT doc_id, place, CASE
        WHEN [word, second] = ['cc', 'by'] THEN 'cc-by'
        WHEN [word, second, third] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN [word, second, third] = ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM ($word_runs)
    WHERE label IS NOT NULL
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN places USING (doc_id)
GROUP BY ALL
