WITH badged AS (
    SELECT DISTINCT source, crawl_id, page_no, pos, detail_url, status_raw,
        regexp_replace(status_raw, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS badge,
        coalesce(lower(badge), '')
            IN ('verhuurd', 'onder optie', 'onder bod', 'verhuurd onder voorbehoud', 'recently rented') AS taken
    FROM cards
)
SELECT source, crawl_id, page_no, count(detail_url) AS card_count, count(detail_url) FILTER (taken) AS rented,
    count(detail_url) FILTER (badge = 'Verhuurd') AS rented_exact,
    rented = card_count AS exhausted, rented_exact = card_count AS exhausted_exact
FROM badged GROUP BY source, crawl_id, page_no
