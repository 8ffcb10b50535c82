SELECT DISTINCT record_id, status AS status_raw,
    CASE WHEN lower(regexp_replace(status, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'))
        IN ('verhuurd', 'onder optie', 'onder bod', 'verhuurd onder voorbehoud', 'recently rented')
    THEN 'rented' ELSE 'available' END AS status
FROM raw_listings
