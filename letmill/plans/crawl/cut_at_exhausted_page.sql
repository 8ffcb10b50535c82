WITH badged AS (
    SELECT DISTINCT source, crawl_id, page_no, pos, detail_url, status_raw,
        regexp_replace(status_raw, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS badge,
        coalesce(lower(badge), '')
            IN ('verhuurd', 'onder optie', 'onder bod', 'verhuurd onder voorbehoud', 'recently rented') AS taken
    FROM cards
),
flagged AS (
    SELECT *, bool_and(taken OR detail_url IS NULL) OVER (PARTITION BY source, crawl_id, page_no) AS exhausted FROM badged
)
SELECT source, crawl_id, page_no, pos, detail_url, status_raw FROM flagged
QUALIFY NOT bool_or(exhausted) OVER (PARTITION BY source, crawl_id ORDER BY page_no) AND detail_url IS NOT NULL
