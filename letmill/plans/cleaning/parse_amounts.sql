WITH texts AS (
    SELECT DISTINCT record_id, price, deposit, servicecosts,
        if(coalesce(regexp_matches(livingsurface, '[^\s\pZ\x0b\x85]'), false), livingsurface, other_surface) AS livingsurface,
        totalvolume
    FROM raw_listings
)
SELECT record_id,
    try_cast(translate(regexp_extract(COLUMNS(* EXCLUDE (record_id)), '\b(\d{1,3}(?:[.,]\d{3})+|\d+)'), '.,', '') AS INT)
FROM texts
