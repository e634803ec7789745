WITH hosts AS (
    SELECT DISTINCT request_id, run_id,
           nullif(lower(regexp_extract(
               url, '^(?:[^:/?#]+:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)', 1)), '') AS host
    FROM crawl_requests
)
SELECT request_id, run_id, host,
       coalesce(ends_with('.' || host, '.store.shop.example')
                OR (job = 'reviews' AND ends_with('.' || host, '.hub.example')), false) AS allowed
FROM hosts LEFT JOIN crawl_runs USING (run_id)
