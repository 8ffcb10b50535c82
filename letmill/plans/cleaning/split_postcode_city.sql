WITH lines AS (
    SELECT DISTINCT record_id, regexp_replace(address, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS line,
        regexp_extract(line, '(?s)(\d{4})[\s\pZ\x0b\x85]*([A-Za-z]{2})\b,?(.*)', ['digits', 'letters', 'rest']) AS parts
    FROM raw_listings
)
SELECT record_id, nullif(parts.digits || parts.letters, '') AS zipcode,
    nullif(CASE WHEN zipcode IS NULL THEN regexp_split_to_array(line, '[\s\pZ\x0b\x85]+')[-1]
        ELSE regexp_replace(parts.rest, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') END, '') AS city
FROM lines
