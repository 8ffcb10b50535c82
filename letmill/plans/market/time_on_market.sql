WITH sightings AS (
    SELECT * FROM listing_archive
    QUALIFY row_number() OVER (PARTITION BY source, crawl_id, id ORDER BY scraped_at DESC, row_id DESC) = 1
),
runs AS (
    SELECT source, crawl_id, started_at, row_number() OVER (PARTITION BY source ORDER BY started_at, crawl_id) AS run
    FROM crawls WHERE kept = 'listings' AND finished_at IS NOT NULL
),
offers AS (SELECT source, id, run, started_at FROM sightings JOIN runs USING (source, crawl_id) WHERE status = 'available'),
starts AS (FROM offers o ANTI JOIN offers p ON p.source = o.source AND p.id = o.id AND p.run = o.run - 1),
finals AS (FROM offers o ANTI JOIN offers n ON n.source = o.source AND n.id = o.id AND n.run = o.run + 1)
SELECT s.source, s.id, (row_number() OVER (PARTITION BY s.source, s.id ORDER BY s.run))::INT AS spell_no,
    s.started_at AS listed_at, r.started_at AS ended_at, f.run - s.run + 1 AS crawl_count,
    (r.started_at::DATE - s.started_at::DATE)::INT AS days_listed
FROM starts s
ASOF JOIN finals f ON f.source = s.source AND f.id = s.id AND s.run <= f.run
LEFT JOIN runs r ON r.source = s.source AND r.run = f.run + 1
