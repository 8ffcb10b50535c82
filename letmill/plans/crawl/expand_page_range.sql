WITH stored AS (
    SELECT * FROM responses JOIN sources USING (source)
    WHERE body IS NOT NULL AND (http_status BETWEEN 200 AND 299 OR list_contains(extra_statuses, http_status))
    QUALIFY row_number() OVER (PARTITION BY source, crawl_id, url, kind ORDER BY fetched_at, response_id) = 1
),
totals AS (
    SELECT source, crawl_id, start_url,
        try_cast(regexp_extract(body, 'window\.FWP_JSON = [^;]*"total_pages":(\d+)[,}][^;]*;', 1) AS INT) AS total_pages
    FROM stored WHERE layout = 'script_pager' AND kind = 'index' AND url = start_url
),
numbered AS (SELECT *, unnest(generate_series(1, total_pages))::INT AS page_no FROM totals),
wanted AS (SELECT source, crawl_id, page_no, total_pages, start_url || '?_paged=' || page_no AS url FROM numbered)
SELECT wanted.*, response_id IS NOT NULL AS is_stored
FROM wanted LEFT JOIN (FROM stored WHERE kind = 'index') USING (source, crawl_id, url)
