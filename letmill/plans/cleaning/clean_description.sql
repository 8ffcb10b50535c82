WITH texts AS (
    SELECT DISTINCT record_id,
        string_split(regexp_replace(description, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), chr(10)) AS lines,
        CASE WHEN NOT regexp_full_match(lines[1], 'Omschrijving\r?') THEN 1
            WHEN regexp_full_match(lines[2], 'English translation below\r?') THEN 3 ELSE 2 END AS first_line,
        chr(10) || array_to_string(lines[first_line:], chr(10)) AS rest,
        split_part(split_part(rest, '*English*', 1), chr(10) || '--', 1) AS kept
    FROM raw_listings
)
SELECT record_id, nullif(regexp_replace(kept, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), '') AS description,
    coalesce(kept <> rest, false) AS was_cut
FROM texts
