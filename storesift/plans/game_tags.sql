WITH current_games AS (
    SELECT * FROM game_feed
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY scraped_at DESC, item_id DESC) = 1
), listed AS (
    SELECT app_id, trim(unnest(tags), E' \t\r\n') AS tag, generate_subscripts(tags, 1) AS place
    FROM current_games
), tagged AS (
    SELECT app_id, tag, min(place) AS first_place, count(*) OVER (PARTITION BY tag) AS tag_games
    FROM listed
    WHERE tag <> ''
    GROUP BY app_id, tag
)
SELECT app_id, tag,
       (row_number() OVER (PARTITION BY app_id ORDER BY first_place))::INT AS position,
       tag_games,
       ln((SELECT count(*) FROM current_games) / tag_games) AS weight
FROM tagged
