SELECT DISTINCT record_id, coalesce(regexp_matches(parking, '[^\s\pZ\x0b\x85]'), false)::INT AS parking,
    CASE WHEN regexp_matches(description, '(?i)(^|[^\pL\p{Nd}_])gemeubileerd') THEN 'furnished' END AS furnishedstate
FROM raw_listings
