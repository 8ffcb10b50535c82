WITH sightings AS (
    SELECT * FROM listing_archive
    QUALIFY row_number() OVER (PARTITION BY source, crawl_id, id ORDER BY scraped_at DESC, row_id DESC) = 1
),
published AS (
    SELECT source, crawl_id FROM crawls WHERE kept = 'listings' AND finished_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY started_at DESC, crawl_id DESC) = 1
)
SELECT source, id, crawl_id, url, status, price FROM sightings JOIN published USING (source, crawl_id)
