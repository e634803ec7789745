WITH current_reviews AS (
    SELECT * FROM review_feed
    WHERE app_id IS NOT NULL AND miniprofile IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY app_id, miniprofile ORDER BY scraped_at DESC, item_id DESC) = 1
), typed AS (
    SELECT *,
           trim(title, E' \t\r\n') AS verdict,
           try_cast(replace(regexp_extract(
               trim(hours, E' \t\r\n'),
               '^((?:[0-9]{1,3}(?:,[0-9]{3}){1,2}|[0-9]{1,9})(?:\.[0-9]+)?) hours played$', 1),
               ',', '') AS DOUBLE) AS hours_played
    FROM current_reviews
), owned AS (
    SELECT *,
           try_cast(replace(regexp_extract(
               trim(products_in_account, E' \t\r\n'),
               '^([0-9]{1,3}(?:,[0-9]{3}){1,2}|[0-9]{1,9}) products? owned$', 1),
               ',', '') AS BIGINT) AS products
    FROM typed
)
SELECT miniprofile,
       count(*) AS reviews,
       count(*) FILTER (verdict = 'Recommended') AS positive,
       count(*) FILTER (verdict = 'Not Recommended') AS negative,
       sum(hours_played) AS total_hours,
       last(user_href ORDER BY scraped_at, item_id) FILTER (user_href IS NOT NULL) AS user_href,
       last(products ORDER BY scraped_at, item_id) FILTER (products IS NOT NULL) AS products_owned
FROM owned
GROUP BY miniprofile
