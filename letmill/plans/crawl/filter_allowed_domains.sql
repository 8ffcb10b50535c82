WITH asked AS (
    SELECT DISTINCT request_id, source, crawl_id, url,
        nullif(lower(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), '^.*@|:[^:\]]*$', '', 'g')), '') AS host
    FROM requests
)
SELECT asked.* FROM asked JOIN sources USING (source)
WHERE allowed_domain IS NULL OR asked.host = lower(allowed_domain) OR ends_with(asked.host, '.' || lower(allowed_domain))
