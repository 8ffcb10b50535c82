WITH titles AS (
    SELECT DISTINCT record_id, regexp_replace(title, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS whole,
        if(contains(whole, ' - '), ' - ', '-') AS mark, instr(reverse(whole), mark) AS from_end
    FROM raw_listings JOIN sources USING (source) WHERE layout = 'price_cell'
),
sides AS (
    SELECT record_id, if(from_end = 0, whole, left(whole, length(whole) - from_end - length(mark) + 1)) AS line,
        if(from_end = 0, '', replace(right(whole, from_end - 1), 'St.', '')) AS place
    FROM titles
),
worded AS (
    SELECT *, regexp_replace(
        regexp_replace(trim(regexp_replace(line, '[\s\pZ\x0b\x85]+', ' ', 'g')), '(\d+[A-Za-z]*) tm \d+[A-Za-z]*', '\1', 'g'),
        ' (I|II|III|IV|V)$', '') AS words
    FROM sides
),
numbered AS (SELECT *, regexp_extract(words, '(^| )(\d+ [A-Za-z]|\d+|\d+[A-Za-z-]\S*)$', 2) AS number FROM worded)
SELECT record_id, nullif(trim(left(words, length(words) - length(number))), '') AS street,
    nullif(number, '') AS streetnr,
    nullif(regexp_replace(place, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), '') AS city
FROM numbered
