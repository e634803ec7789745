WITH split AS (
    SELECT DISTINCT request_id,
           regexp_extract(
               url, '(?s)^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?',
               ['scheme', 'authority', 'path', 'query', 'fragment']) AS parts
    FROM crawl_requests
)
SELECT request_id,
       lower(coalesce(parts.scheme, '')) AS scheme,
       coalesce(parts.authority, '') AS authority,
       regexp_replace(parts.path, ';[^/]*$', '') AS path,
       regexp_extract(parts.path, ';([^/]*)$', 1) AS params,
       coalesce(parts.query, '') AS query,
       coalesce(parts.fragment, '') AS fragment
FROM split
