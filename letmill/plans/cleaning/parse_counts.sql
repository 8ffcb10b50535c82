SELECT DISTINCT record_id,
    try_cast(regexp_extract(r.rooms, '^[\s\pZ\x0b\x85]*(\d+)', 1) AS INT) AS rooms,
    try_cast(CASE WHEN coalesce(regexp_matches(bedrooms, '[^\s\pZ\x0b\x85]'), false)
        THEN regexp_extract(bedrooms, '^[\s\pZ\x0b\x85]*(\d+)', 1)
        ELSE regexp_extract(r.rooms, '(\d+)[\s\pZ\x0b\x85]*slaapkamer', 1) END AS INT) AS bedrooms,
    try_cast(regexp_extract(bathrooms, '^[\s\pZ\x0b\x85]*(\d+)', 1) AS INT) AS bathrooms,
    try_cast(regexp_extract(totalfloors, '^[\s\pZ\x0b\x85]*(\d+)', 1) AS INT) AS totalfloors,
    try_cast(regexp_extract(split_part(construction_year, '-', -1), '^[\s\pZ\x0b\x85]*(\d+)[\s\pZ\x0b\x85]*$', 1) AS INT)
        AS construction_year
FROM raw_listings r
