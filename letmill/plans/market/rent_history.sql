WITH sightings AS (
    SELECT * FROM listing_archive
    QUALIFY row_number() OVER (PARTITION BY source, crawl_id, id ORDER BY scraped_at DESC, row_id DESC) = 1
),
priced AS (
    SELECT source, id, price, scraped_at, row_number() OVER home AS turn, lag(price) OVER home AS previous,
        count(*) OVER (PARTITION BY source, id) AS total
    FROM sightings WHERE price IS NOT NULL
    WINDOW home AS (PARTITION BY source, id ORDER BY scraped_at, row_id)
)
SELECT source, id, (row_number() OVER home)::INT AS version, price, scraped_at AS valid_from,
    lead(scraped_at) OVER home AS valid_to, coalesce(lead(turn) OVER home, total + 1) - turn AS sightings
FROM priced WHERE price IS DISTINCT FROM previous
WINDOW home AS (PARTITION BY source, id ORDER BY turn)
