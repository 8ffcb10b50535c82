WITH sightings AS (
    SELECT * FROM listing_archive
    QUALIFY row_number() OVER (PARTITION BY source, crawl_id, id ORDER BY scraped_at DESC, row_id DESC) = 1
),
runs AS (
    SELECT source, crawl_id, started_at, row_number() OVER (PARTITION BY source ORDER BY started_at, crawl_id) AS run
    FROM crawls WHERE kept = 'listings' AND finished_at IS NOT NULL
),
offers AS (SELECT source, id, run, price FROM sightings JOIN runs USING (source, crawl_id) WHERE status = 'available'),
compared AS (
    SELECT source, id, run, a.price AS old_price, b.price AS new_price,
        CASE WHEN a.id IS NULL THEN 'new' WHEN b.id IS NULL THEN 'gone' WHEN a.price <> b.price THEN 'repriced' END AS change
    FROM (SELECT * REPLACE (run + 1 AS run) FROM offers) a FULL JOIN offers b USING (source, id, run)
)
SELECT c.source, b.crawl_id, id, a.crawl_id AS previous_crawl_id, change, old_price, new_price
FROM compared c
JOIN runs a ON a.source = c.source AND a.run = c.run - 1
JOIN runs b ON b.source = c.source AND b.run = c.run
WHERE change IS NOT NULL
