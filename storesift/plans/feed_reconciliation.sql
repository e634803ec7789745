WITH current_games AS (
    SELECT * FROM game_feed
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY scraped_at DESC, item_id DESC) = 1
), current_reviews AS (
    SELECT * FROM review_feed
    WHERE app_id IS NOT NULL AND miniprofile IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY app_id, miniprofile ORDER BY scraped_at DESC, item_id DESC) = 1
), ratings AS (
    SELECT app_id,
           regexp_extract(
               trim(rating, E' \t\r\n'),
               '^([0-9]{1,9})% of ([0-9]{1,3}(?:,[0-9]{3}){1,2}|[0-9]{1,9}) player reviews',
               ['positive', 'total']) AS numbers
    FROM current_games
), games AS (
    SELECT app_id,
           CASE WHEN try_cast(numbers.positive AS INT) <= 100
                THEN try_cast(replace(numbers.total, ',', '') AS BIGINT) END AS advertised
    FROM ratings
), reviews AS (
    SELECT app_id, count(*) AS total FROM current_reviews GROUP BY app_id
)
SELECT app_id,
       CASE WHEN games.app_id IS NULL THEN 'reviews_only'
            WHEN total IS NULL THEN 'game_only'
            ELSE 'both' END AS state,
       coalesce(total, 0) AS collected,
       advertised,
       collected / nullif(advertised, 0) AS coverage
FROM games FULL JOIN reviews USING (app_id)
