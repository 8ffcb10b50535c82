WITH latest AS (
    SELECT * FROM listing_archive
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY scraped_at DESC, row_id DESC) = 1
),
homes AS (
    SELECT source, id, price, livingsurface::BIGINT AS area, lat, lon FROM latest
    WHERE status = 'available' AND price BETWEEN 100 AND 20000 AND livingsurface > 0
        AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
),
pairs AS (
    SELECT a.source, a.id, b.source AS other_source, b.id AS other_id, a.price, b.price AS other_price,
        round(2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))))::INT AS distance_m
    FROM homes a JOIN homes b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
    WHERE (a.source, a.id) <> (b.source, b.id) AND 5 * b.area BETWEEN 4 * a.area AND 6 * a.area
)
SELECT source, id, (row_number() OVER (PARTITION BY source, id ORDER BY distance_m, other_source, other_id))::INT AS place,
    other_source, other_id, distance_m, price, other_price
FROM pairs WHERE distance_m <= 500
QUALIFY place <= 5
