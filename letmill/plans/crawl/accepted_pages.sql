WITH stored AS (
    SELECT * FROM responses JOIN sources USING (source)
    WHERE body IS NOT NULL AND (http_status BETWEEN 200 AND 299 OR list_contains(extra_statuses, http_status))
    QUALIFY row_number() OVER (PARTITION BY source, crawl_id, url, kind ORDER BY fetched_at, response_id) = 1
),
counts AS (
    SELECT r.source, crawl_id, url, kind, count(DISTINCT response_id) AS attempts,
        count(DISTINCT response_id) FILTER (s.source IS NOT NULL AND body IS NOT NULL
            AND (http_status BETWEEN 200 AND 299 OR list_contains(extra_statuses, http_status))) AS accepted
    FROM responses r LEFT JOIN sources s ON s.source = r.source
    GROUP BY ALL
)
SELECT counts.*, response_id, http_status, coalesce(final_url, stored.url) <> stored.url AS redirected
FROM counts LEFT JOIN stored USING (source, crawl_id, url, kind)
