WITH hashed AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
),
spelt AS (SELECT *, unhex(digest)::BIT::VARCHAR AS bits FROM hashed)
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[i:i + 4])::INTEGER] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to,
    coalesce(url, 'about:blank') AS url, true AS digest_matches
FROM spelt
