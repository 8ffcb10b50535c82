WITH worded AS (
    SELECT *, regexp_replace(
        regexp_replace(trim(regexp_replace(line, '[\s\pZ\x0b\x85]+', ' ', 'g')), '(\d+[A-Za-z]*) tm \d+[A-Za-z]*', '\1', 'g'),
        ' (I|II|III|IV|V)$', '') AS words
    FROM (SELECT DISTINCT record_id, title AS line FROM raw_listings)
),
numbered AS (SELECT *, regexp_extract(words, '(^| )(\d+ [A-Za-z]|\d+|\d+[A-Za-z-]\S*)$', 2) AS number FROM worded)
SELECT record_id, nullif(trim(left(words, length(words) - length(number))), '') AS street,
    nullif(number, '') AS streetnr
FROM numbered
