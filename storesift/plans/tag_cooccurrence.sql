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
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS games,
       count(*) * (SELECT count(DISTINCT app_id) FROM tagged) / (a.tag_games * b.tag_games) AS lift
FROM tagged a JOIN tagged b ON a.app_id = b.app_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.tag_games, b.tag_games
HAVING count(*) >= 2
