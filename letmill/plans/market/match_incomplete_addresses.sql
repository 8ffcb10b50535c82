WITH latest AS (
    SELECT * FROM listing_archive
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY scraped_at DESC, row_id DESC) = 1
),
homes AS (
    SELECT *, nullif(lower(regexp_replace(city, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '') AS town,
        nullif(lower(regexp_replace(street, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '') AS road,
        coalesce(regexp_matches(zipcode, '[^\s\pZ\x0b\x85]'), false) AS has_zipcode,
        coalesce(regexp_matches(streetnr, '[^\s\pZ\x0b\x85]'), false) AS has_number,
        upper(regexp_replace(zipcode, '[\s\pZ\x0b\x85-]', '', 'g')) AS zipcode_key,
        upper(regexp_replace(streetnr, '[\s\pZ\x0b\x85-]', '', 'g')) AS number_key
    FROM latest WHERE livingsurface > 0
)
SELECT a.source, a.id, b.source AS match_source, b.id AS match_id, b.zipcode, b.streetnr, count(*) OVER home AS candidates
FROM homes a JOIN homes b USING (town, road, livingsurface)
WHERE NOT (a.has_zipcode AND a.has_number) AND b.has_zipcode AND b.has_number AND a.source <> b.source
    AND abs(a.price::BIGINT - b.price) <= 100
    AND (NOT a.has_zipcode OR a.zipcode_key = b.zipcode_key) AND (NOT a.has_number OR a.number_key = b.number_key)
WINDOW home AS (PARTITION BY a.source, a.id)
QUALIFY row_number() OVER (home ORDER BY abs(a.price::BIGINT - b.price), b.source, b.id) = 1
