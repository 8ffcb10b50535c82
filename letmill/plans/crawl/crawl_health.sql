SELECT c.crawl_id, c.source, finished_at IS NOT NULL AS finished,
    (SELECT count(DISTINCT request_id) FROM requests q WHERE q.source = c.source AND q.crawl_id = c.crawl_id) AS request_count,
    count(response_id) AS response_count,
    (SELECT count(DISTINCT url) FROM requests q ANTI JOIN responses USING (source, crawl_id, url)
        WHERE q.source = c.source AND q.crawl_id = c.crawl_id) AS unanswered,
    count(response_id) FILTER (http_status BETWEEN 200 AND 299) AS ok,
    count(response_id) FILTER (http_status IS NULL) AS timeouts,
    response_count - ok - timeouts AS failed,
    count(response_id) FILTER (final_url <> url) AS redirected,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    max(fetched_at) AS last_fetched_at
FROM crawls c LEFT JOIN (SELECT DISTINCT * FROM responses) r ON r.source = c.source AND r.crawl_id = c.crawl_id
WHERE kept = 'pages'
GROUP BY c.crawl_id, c.source, finished_at
