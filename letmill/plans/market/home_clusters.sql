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
members AS (SELECT source, id, min(origin) AS cluster_id FROM latest JOIN reached USING (row_id) GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(DISTINCT source) OVER (PARTITION BY cluster_id) AS source_count
FROM members
