WITH RECURSIVE details AS (
    SELECT *, coalesce(lower(regexp_replace(status, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '')
        IN ('verhuurd', 'onder optie', 'onder bod', 'verhuurd onder voorbehoud', 'recently rented') AS is_rented
    FROM raw_listings
    QUALIFY row_number() OVER (PARTITION BY source, crawl_id, url ORDER BY scraped_at, record_id) = 1
),
counts AS (
    SELECT c.source, c.crawl_id, c.page_no, count(c.detail_url) AS expected, count(d.record_id) AS processed,
        count(*) FILTER (d.is_rented) AS rented
    FROM (SELECT DISTINCT * FROM cards) c
    LEFT JOIN details d ON d.source = c.source AND d.crawl_id = c.crawl_id AND d.url = c.detail_url
    GROUP BY ALL
),
spans AS (
    SELECT source, crawl_id, min(seen_at) AS first_seen, max(seen_at) AS last_seen
    FROM (SELECT source, crawl_id, seen_at FROM cards UNION ALL SELECT source, crawl_id, scraped_at FROM raw_listings)
    GROUP BY ALL
),
walk AS (
    SELECT source, crawl_id, 1 AS page_no FROM spans
    UNION ALL
    SELECT source, crawl_id, page_no + 1 FROM walk JOIN counts USING (source, crawl_id, page_no)
    WHERE processed = expected AND rented < expected
),
unread AS (
    SELECT DISTINCT source, crawl_id, page_no, detail_url
    FROM cards c ANTI JOIN details d ON d.source = c.source AND d.crawl_id = c.crawl_id AND d.url = c.detail_url
    WHERE detail_url IS NOT NULL
)
SELECT source, crawl_id, page_no,
    CASE WHEN expected IS NULL THEN 'fetch_page' WHEN processed < expected THEN 'fetch_detail' ELSE 'stop' END AS step,
    detail_url, first_seen, last_seen,
    step <> 'stop' AND first_seen + INTERVAL 6 DAY < (SELECT max(last_seen) FROM spans) AS is_expired
FROM (SELECT source, crawl_id, max(page_no) AS page_no FROM walk GROUP BY ALL)
JOIN spans USING (source, crawl_id)
LEFT JOIN counts USING (source, crawl_id, page_no)
LEFT JOIN unread USING (source, crawl_id, page_no)
