WITH latest AS (
    SELECT * FROM listing_archive
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY scraped_at DESC, row_id DESC) = 1
),
offers AS (
    SELECT *, nullif(lower(regexp_replace(city, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '') AS town,
        price / livingsurface AS rent_per_m2
    FROM latest WHERE status = 'available' AND price BETWEEN 100 AND 20000 AND livingsurface > 0
)
SELECT town, (row_number() OVER (PARTITION BY town ORDER BY rent_per_m2, source, id))::INT AS place,
    source, id, price, livingsurface, rent_per_m2
FROM offers WHERE town IS NOT NULL
QUALIFY place <= 10
