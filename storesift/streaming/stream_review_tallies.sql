WITH current_reviews AS (
    SELECT * FROM review_feed
    WHERE app_id IS NOT NULL AND miniprofile IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY app_id, miniprofile ORDER BY scraped_at DESC, item_id DESC) = 1
)
SELECT app_id,
       count(*) AS reviewers,
       count(*) FILTER (trim(title, E' \t\r\n') = 'Recommended') AS positive,
       count(*) FILTER (trim(title, E' \t\r\n') = 'Not Recommended') AS negative,
       max(scraped_at) AS updated_at
FROM current_reviews
GROUP BY app_id
