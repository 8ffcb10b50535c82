WITH split AS (
    SELECT DISTINCT * REPLACE (coalesce(request_body, '') AS request_body), split_part(url, '#', 1) AS plain,
        list_sort(list_filter(string_split(regexp_extract(plain, '(?s)\?(.*)', 1), '&'), lambda x: x <> '')) AS pieces
    FROM requests
),
canonical AS (
    SELECT *, split_part(plain, '?', 1) || if(len(pieces) > 0, '?' || array_to_string(pieces, '&'), '') AS canonical_url
    FROM split
)
SELECT source, crawl_id, method, canonical_url, request_body, request_id, url, requested_at, count(*) OVER same AS copies
FROM canonical
WINDOW same AS (PARTITION BY source, crawl_id, method, canonical_url, request_body)
QUALIFY row_number() OVER (same ORDER BY requested_at, request_id) = 1
