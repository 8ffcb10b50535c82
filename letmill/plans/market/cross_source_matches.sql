WITH latest AS (
    SELECT * FROM listing_archive
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY scraped_at DESC, row_id DESC) = 1
),
homes AS (
    SELECT source, price, upper(regexp_replace(zipcode, '[\s\pZ\x0b\x85-]', '', 'g')) AS zipcode,
        upper(regexp_replace(streetnr, '[\s\pZ\x0b\x85-]', '', 'g')) AS streetnr
    FROM latest
)
SELECT zipcode, streetnr, count(*) AS homes, count(DISTINCT source) AS source_count,
    string_agg(DISTINCT source, ';' ORDER BY source) AS source_list, min(price) AS min_price, max(price) AS max_price
FROM homes WHERE zipcode <> '' AND streetnr <> ''
GROUP BY ALL HAVING source_count >= 2
