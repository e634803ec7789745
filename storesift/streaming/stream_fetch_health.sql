SELECT lower(regexp_extract(url, '^(?:[^:/?#]+:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)', 1))
           AS host,
       time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start,
       count(*) AS attempts,
       count(*) FILTER (status BETWEEN 200 AND 299 AND body IS NOT NULL) AS good,
       count(*) FILTER (status IN (301, 302, 303, 307, 308)
                        AND trim(try(decode(location)), E' \t\r\n') <> '') AS redirects,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status IS NULL) AS no_response
FROM (SELECT DISTINCT * FROM captures)
GROUP BY ALL
