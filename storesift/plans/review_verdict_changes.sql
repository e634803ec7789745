WITH sightings AS (
    SELECT item_id, app_id, miniprofile, scraped_at,
           CASE trim(title, E' \t\r\n')
               WHEN 'Recommended' THEN true WHEN 'Not Recommended' THEN false END AS is_recommended
    FROM review_feed
    WHERE app_id IS NOT NULL AND miniprofile IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY app_id, miniprofile, scraped_at ORDER BY item_id DESC) = 1
)
SELECT item_id, app_id, miniprofile, scraped_at AS changed_at,
       lag(scraped_at) OVER review AS previous_at, is_recommended
FROM sightings
WHERE is_recommended IS NOT NULL
WINDOW review AS (PARTITION BY app_id, miniprofile ORDER BY scraped_at)
QUALIFY is_recommended <> lag(is_recommended) OVER review
