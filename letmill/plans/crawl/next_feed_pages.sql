WITH stored AS (
    SELECT * FROM responses JOIN sources USING (source)
    WHERE body IS NOT NULL AND (http_status BETWEEN 200 AND 299 OR list_contains(extra_statuses, http_status))
    QUALIFY row_number() OVER (PARTITION BY source, crawl_id, url, kind ORDER BY fetched_at, response_id) = 1
),
totals AS (
    SELECT source, crawl_id, start_url,
        try_cast(json_extract_string(if(json_valid(body), body, '{}'), '$.page.totalItems') AS INT) AS total_items
    FROM stored WHERE layout = 'nested_feed' AND kind = 'feed' AND url = start_url
),
numbered AS (SELECT *, unnest(generate_series(1, (total_items - 1) // 100))::INT AS page_number FROM totals),
wanted AS (
    SELECT source, crawl_id, page_number, total_items,
        regexp_replace(start_url, 'pageNumber=\d+', 'pageNumber=' || page_number) AS url
    FROM numbered
)
SELECT wanted.*, response_id IS NOT NULL AS is_stored
FROM wanted LEFT JOIN (FROM stored WHERE kind = 'feed') USING (source, crawl_id, url)
