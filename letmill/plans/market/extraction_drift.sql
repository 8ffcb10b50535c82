WITH sightings AS (
    SELECT * FROM listing_archive
    QUALIFY row_number() OVER (PARTITION BY source, crawl_id, id ORDER BY scraped_at DESC, row_id DESC) = 1
),
cells AS (
    SELECT source, crawl_id, field, coalesce(regexp_matches(value, '[^\s\pZ\x0b\x85]'), false) AS filled
    FROM (
        SELECT source, crawl_id, CASE WHEN len(photos) > 0 THEN 'some' END AS photos,
            COLUMNS(* EXCLUDE (row_id, source, crawl_id, scraped_at, photos))::VARCHAR
        FROM sightings
    ) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (source, crawl_id))))
),
runs AS (
    SELECT source, crawl_id, started_at, row_number() OVER (PARTITION BY source ORDER BY started_at, crawl_id) AS run
    FROM crawls WHERE kept = 'listings' AND finished_at IS NOT NULL
),
rates AS (
    SELECT source, crawl_id, field, count(*) AS total, count(*) FILTER (filled) AS filled,
        row_number() OVER (PARTITION BY source, field ORDER BY run) AS turn
    FROM cells JOIN runs USING (source, crawl_id) GROUP BY source, crawl_id, field, run
)
SELECT b.source, b.crawl_id, b.field, a.crawl_id AS previous_crawl_id, a.filled / a.total AS previous_rate,
    b.filled / b.total AS fill_rate
FROM rates a JOIN rates b ON b.source = a.source AND b.field = a.field AND b.turn = a.turn + 1
WHERE 5 * a.filled >= 4 * a.total AND 5 * b.filled <= b.total
