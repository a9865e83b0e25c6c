WITH spellings AS (
    SELECT street, count(*) AS reports,
        trim(regexp_replace(lower(nfc_normalize(street)), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS folded
    FROM congestion_reports
    WHERE street IS NOT NULL
    GROUP BY street
)
SELECT street, folded, first(street) OVER (PARTITION BY folded ORDER BY reports DESC, street) AS canonical,
    reports, sum(reports) OVER (PARTITION BY folded)::BIGINT AS group_reports
FROM spellings
QUALIFY count(*) OVER (PARTITION BY folded) > 1
