WITH texts AS (
    SELECT DISTINCT record_id, regexp_replace(availablefromdate, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS whole,
        regexp_replace(whole, '^Beschikbaar per ', '') AS rest,
        nullif(regexp_replace(rest, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), '') AS wording
    FROM raw_listings
)
SELECT record_id, wording AS availablefromdate,
    CASE WHEN regexp_full_match(wording, '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(wording, '%d-%m-%Y')::DATE END
        AS available_date
FROM texts
