WITH badged AS (
    SELECT DISTINCT source, crawl_id, page_no, pos, detail_url, status_raw,
        regexp_replace(status_raw, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS badge,
        coalesce(lower(badge), '')
            IN ('verhuurd', 'onder optie', 'onder bod', 'verhuurd onder voorbehoud', 'recently rented') AS taken
    FROM cards
),
details AS (
    SELECT *, coalesce(lower(regexp_replace(status, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '')
        IN ('verhuurd', 'onder optie', 'onder bod', 'verhuurd onder voorbehoud', 'recently rented') AS is_rented
    FROM raw_listings
    QUALIFY row_number() OVER (PARTITION BY source, crawl_id, url ORDER BY scraped_at, record_id) = 1
)
SELECT c.source, c.crawl_id, page_no, pos, detail_url, record_id,
    nullif(regexp_replace(title, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), '') AS title,
    try_cast(translate(regexp_extract(price, '\b(\d{1,3}(?:[.,]\d{3})+|\d+)'), '.,', '') AS INT) AS price,
    if(is_rented, 'rented', 'available') AS detail_status
FROM badged c JOIN details d ON d.source = c.source AND d.crawl_id = c.crawl_id AND d.url = c.detail_url
WHERE NOT taken
