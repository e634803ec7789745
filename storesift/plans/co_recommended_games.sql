WITH current_reviews AS (
    SELECT * FROM review_feed
    WHERE app_id IS NOT NULL AND miniprofile IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY app_id, miniprofile ORDER BY scraped_at DESC, item_id DESC) = 1
), likes AS (
    SELECT app_id, miniprofile, count(*) OVER (PARTITION BY app_id) AS fans
    FROM current_reviews
    WHERE trim(title, E' \t\r\n') = 'Recommended'
), pairs AS (
    SELECT a.app_id, b.app_id AS other_app_id, count(*) AS shared,
           count(*) / (a.fans + b.fans - count(*)) AS similarity
    FROM likes a JOIN likes b ON a.miniprofile = b.miniprofile AND a.app_id <> b.app_id
    GROUP BY a.app_id, b.app_id, a.fans, b.fans
    HAVING count(*) >= 2
)
SELECT app_id,
       (row_number() OVER (PARTITION BY app_id ORDER BY similarity DESC, other_app_id))::INT
           AS place,
       other_app_id, shared, similarity
FROM pairs
QUALIFY place <= 10
