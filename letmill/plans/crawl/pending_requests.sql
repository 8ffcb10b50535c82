SELECT source, url, count(DISTINCT request_id) AS request_count, count(DISTINCT crawl_id) AS crawl_count,
    min(requested_at) AS first_requested_at
FROM requests ANTI JOIN responses USING (source, url)
GROUP BY ALL
