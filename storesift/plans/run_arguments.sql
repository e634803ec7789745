WITH typed AS (
    SELECT run_id, job,
           trim(coalesce(total_count, ''), E' \t\r\n') AS total_text,
           trim(coalesce(per_page, ''), E' \t\r\n') AS per_page_text,
           trim(coalesce(filter_language, ''), E' \t\r\n') AS language,
           regexp_full_match(total_text, '[0-9]{0,9}') AS total_is_valid,
           regexp_full_match(per_page_text, '[0-9]{0,9}') AS per_page_is_valid
    FROM crawl_runs
)
SELECT run_id,
       CASE WHEN total_is_valid THEN nullif(try_cast(total_text AS BIGINT), 0) END AS total_count,
       CASE WHEN per_page_is_valid
            THEN coalesce(nullif(try_cast(per_page_text AS BIGINT), 0), 100) END AS per_page,
       CASE WHEN job = 'reviews' THEN coalesce(nullif(language, ''), 'all') END AS filter_language,
       CASE WHEN NOT total_is_valid THEN 'bad_total_count'
            WHEN NOT per_page_is_valid THEN 'bad_per_page' END AS problem
FROM typed
