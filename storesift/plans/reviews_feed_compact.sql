SELECT item_id, scraped_at, app_id, found_helpful, title, hours, content, user_href,
       products_in_account, miniprofile,
       min(scraped_at) OVER review AS first_seen_at,
       count(*) OVER review AS copies
FROM review_feed
WINDOW review AS (
    PARTITION BY app_id, miniprofile,
                 CASE WHEN app_id IS NULL OR miniprofile IS NULL THEN item_id END
)
QUALIFY row_number() OVER (review ORDER BY scraped_at DESC, item_id DESC) = 1
