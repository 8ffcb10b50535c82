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
)
SELECT source, field, count(*) AS sightings, count(*) FILTER (filled) AS filled, avg(cells.filled::INT) AS fill_rate
FROM cells GROUP BY source, field
