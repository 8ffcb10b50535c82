WITH sightings AS (
    SELECT * FROM listing_archive
    QUALIFY row_number() OVER (PARTITION BY source, crawl_id, id ORDER BY scraped_at DESC, row_id DESC) = 1
),
offers AS (
    SELECT source, id, date_trunc('week', scraped_at)::DATE AS week_start,
        nullif(lower(regexp_replace(city, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '') AS town,
        row_number() OVER (PARTITION BY source, id ORDER BY scraped_at, row_id) AS turn
    FROM sightings WHERE status = 'available'
)
SELECT town, week_start, count(DISTINCT (source, id)) AS homes, count(*) FILTER (turn = 1) AS new_homes,
    count(DISTINCT source) AS source_count
FROM offers GROUP BY ALL
