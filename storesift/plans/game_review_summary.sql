WITH current_games AS (
    SELECT * FROM game_feed
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY scraped_at DESC, item_id DESC) = 1
), current_reviews AS (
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
)
SELECT app_id,
       trim(current_games.title, E' \t\r\n') AS title,
       count(miniprofile) AS reviews,
       count(*) FILTER (verdict = 'Recommended') AS positive,
       count(*) FILTER (verdict = 'Not Recommended') AS negative,
       positive / nullif(positive + negative, 0) AS positive_share,
       median(hours_played) AS median_hours
FROM current_games LEFT JOIN typed USING (app_id)
GROUP BY app_id, current_games.title
