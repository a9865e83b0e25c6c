-- Each document under the add-one unigram model of those that are not held out. A space is the end token.
WITH tokens AS (
    SELECT doc_id, held_out,
        unnest(list_append(regexp_extract_all($lower_case_text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) FILTER (NOT held_out) AS seen FROM tokens GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) FILTER (seen > 0) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (seen > 0) AS n_known, train_tokens,
    sum(log10((seen + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens JOIN counts USING (token), totals
GROUP BY ALL
