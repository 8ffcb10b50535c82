WITH RECURSIVE latest AS (
    SELECT * FROM listing_archive
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY scraped_at DESC, row_id DESC) = 1
),
addresses AS (
    SELECT row_id, upper(regexp_replace(zipcode, '[\s\pZ\x0b\x85-]', '', 'g')) AS zipcode,
        upper(regexp_replace(streetnr, '[\s\pZ\x0b\x85-]', '', 'g')) AS streetnr
    FROM latest
),
shown AS (
    SELECT * FROM (SELECT DISTINCT row_id, unnest(photos) AS photo FROM latest)
    WHERE coalesce(regexp_matches(photo, '[^\s\pZ\x0b\x85]'), false)
    QUALIFY count(*) OVER (PARTITION BY photo) <= 20
),
links AS (
    SELECT row_id, min(row_id) OVER (PARTITION BY zipcode, streetnr) AS hub FROM addresses WHERE zipcode <> '' AND streetnr <> ''
    UNION SELECT row_id, min(row_id) OVER (PARTITION BY photo) FROM shown
),
both_ways AS (SELECT row_id AS one, hub AS other FROM links UNION SELECT hub, row_id FROM links),
reached(row_id, origin) AS (
    SELECT row_id, row_id FROM latest
    UNION SELECT other, origin FROM reached JOIN both_ways ON one = row_id WHERE other > origin
),
members AS (SELECT source, id, min(origin) AS cluster_id FROM latest JOIN reached USING (row_id) GROUP BY ALL),
last_crawls AS (
    SELECT source, crawl_id FROM crawls WHERE kept = 'listings' AND finished_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY started_at DESC, crawl_id DESC) = 1
),
sightings AS (
    SELECT source, id, status, url, CASE WHEN price BETWEEN 100 AND 20000 THEN price END AS price
    FROM listing_archive JOIN last_crawls USING (source, crawl_id)
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY scraped_at DESC, row_id DESC) = 1
),
cheapest AS (
    SELECT cluster_id, count(*) OVER (PARTITION BY cluster_id) AS offers, source, id, url, price
    FROM sightings JOIN members USING (source, id) WHERE status = 'available'
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY price NULLS LAST, source, id) = 1
),
facts AS (
    SELECT cluster_id,
        first(city ORDER BY scraped_at DESC, row_id DESC) FILTER (regexp_matches(city, '[^\s\pZ\x0b\x85]')) AS city,
        first(zipcode ORDER BY scraped_at DESC, row_id DESC) FILTER (regexp_matches(zipcode, '[^\s\pZ\x0b\x85]')) AS zipcode,
        first(street ORDER BY scraped_at DESC, row_id DESC) FILTER (regexp_matches(street, '[^\s\pZ\x0b\x85]')) AS street,
        first(streetnr ORDER BY scraped_at DESC, row_id DESC) FILTER (regexp_matches(streetnr, '[^\s\pZ\x0b\x85]')) AS streetnr,
        first(propertytype ORDER BY scraped_at DESC, row_id DESC) FILTER (regexp_matches(propertytype, '[^\s\pZ\x0b\x85]')) AS propertytype,
        first(bedrooms ORDER BY scraped_at DESC, row_id DESC) FILTER (bedrooms IS NOT NULL) AS bedrooms,
        first(livingsurface ORDER BY scraped_at DESC, row_id DESC) FILTER (livingsurface > 0) AS livingsurface,
        first(energylabel ORDER BY scraped_at DESC, row_id DESC) FILTER (regexp_matches(energylabel, '[^\s\pZ\x0b\x85]')) AS energylabel,
        len(list_filter(list_distinct(flatten(list(photos))), lambda photo: regexp_matches(photo, '[^\s\pZ\x0b\x85]'))) AS photo_count
    FROM latest JOIN members USING (source, id) GROUP BY cluster_id
),
seen AS (SELECT cluster_id, min(scraped_at) AS first_seen FROM listing_archive JOIN members USING (source, id) GROUP BY cluster_id)
SELECT * FROM cheapest JOIN facts USING (cluster_id) JOIN seen USING (cluster_id)
