WITH badged AS (
    SELECT DISTINCT source, crawl_id, page_no, pos, detail_url, status_raw,
        regexp_replace(status_raw, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS badge,
        coalesce(lower(badge), '')
            IN ('verhuurd', 'onder optie', 'onder bod', 'verhuurd onder voorbehoud', 'recently rented') AS taken
    FROM cards
),
flagged AS (
    SELECT *, if(taken, NULL, detail_url) AS offer,
        bool_and(offer IS NULL) OVER (PARTITION BY source, crawl_id, page_no) AS exhausted,
        bool_or(detail_url IS NOT NULL AND contains(coalesce(status_raw, ''), 'Verhuurd'))
            OVER (PARTITION BY source, crawl_id ORDER BY page_no, pos) AS after_let
    FROM badged
),
stopped AS (SELECT *, min(page_no) FILTER (exhausted) OVER (PARTITION BY source, crawl_id) AS stop_page FROM flagged)
SELECT source, crawl_id, count(DISTINCT page_no) AS page_count, count(DISTINCT offer) AS available_homes, stop_page,
    count(DISTINCT page_no) FILTER (page_no > stop_page) AS pages_saved,
    available_homes - count(DISTINCT offer) FILTER (stop_page IS NULL OR page_no < stop_page) AS missed_by_page,
    available_homes - count(DISTINCT offer) FILTER (NOT after_let) AS missed_by_card
FROM stopped GROUP BY source, crawl_id, stop_page
