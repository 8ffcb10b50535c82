WITH latest AS (
    SELECT * FROM listing_archive
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY scraped_at DESC, row_id DESC) = 1
),
offers AS (
    SELECT nullif(lower(regexp_replace(city, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '') AS town,
        bedrooms, price, livingsurface
    FROM latest WHERE status = 'available' AND price BETWEEN 100 AND 20000 AND town IS NOT NULL
),
grains AS (
    SELECT 'bedrooms' AS grain, * FROM offers
    UNION ALL SELECT 'town', town, NULL, price, livingsurface FROM offers
    UNION ALL SELECT 'all', NULL, NULL, price, livingsurface FROM offers
)
SELECT grain, town, bedrooms, count(*) AS homes, min(price) AS min_rent, max(price) AS max_rent,
    avg(price) AS mean_rent, median(price) AS median_rent,
    sum(price) FILTER (livingsurface > 0) / sum(livingsurface) FILTER (livingsurface > 0) AS rent_per_m2
FROM grains GROUP BY ALL
