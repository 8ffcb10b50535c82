WITH hosts AS (SELECT lower(host) AS host, min(source) AS routed_source, arg_min(layout, source) AS layout FROM sources GROUP BY 1),
asked AS (
    SELECT DISTINCT response_id, source,
        nullif(lower(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), '^.*@|:[^:\]]*$', '', 'g')), '') AS host
    FROM responses
)
SELECT response_id, host, routed_source, layout, routed_source IS NOT DISTINCT FROM source AS agrees
FROM asked LEFT JOIN hosts USING (host)
