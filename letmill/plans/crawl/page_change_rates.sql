WITH stored AS (
    SELECT * FROM responses JOIN sources USING (source)
    WHERE body IS NOT NULL AND (http_status BETWEEN 200 AND 299 OR list_contains(extra_statuses, http_status))
    QUALIFY row_number() OVER (PARTITION BY source, crawl_id, url, kind ORDER BY fetched_at, response_id) = 1
),
compared AS (
    SELECT *, lag(body) OVER (PARTITION BY source, kind, url ORDER BY fetched_at, response_id) AS previous FROM stored
)
SELECT source, kind, count(*) AS page_count, count(previous) AS refetches,
    count(*) FILTER (body = previous) AS unchanged,
    coalesce(sum(strlen(body)) FILTER (body = previous), 0)::BIGINT AS unchanged_bytes,
    (refetches - unchanged) / nullif(refetches, 0) AS change_rate
FROM compared GROUP BY source, kind
