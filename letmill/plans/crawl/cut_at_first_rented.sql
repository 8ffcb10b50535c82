SELECT source, crawl_id, page_no, pos, detail_url, status_raw, (row_number() OVER so_far)::INT AS card_no
FROM (SELECT DISTINCT * FROM cards WHERE detail_url IS NOT NULL)
WINDOW so_far AS (PARTITION BY source, crawl_id ORDER BY page_no, pos)
QUALIFY NOT bool_or(contains(coalesce(status_raw, ''), 'Verhuurd')) OVER so_far
