WITH sightings AS (
    SELECT app_id, scraped_at,
           struct_pack(img_href, title, about, description, date_release, products, rating,
                       developer, publisher, tags) AS details
    FROM game_feed
    QUALIFY row_number() OVER (PARTITION BY app_id, scraped_at ORDER BY item_id DESC) = 1
), compared AS (
    SELECT *,
           details IS DISTINCT FROM lag(details) OVER (PARTITION BY app_id ORDER BY scraped_at)
               AS changed
    FROM sightings
), numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY app_id ORDER BY scraped_at))::INT AS version_no
    FROM compared
), versions AS (
    SELECT app_id, details, version_no, min(scraped_at) AS valid_from, count(*) AS sightings
    FROM numbered
    GROUP BY ALL
)
SELECT app_id, details.*, version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY app_id ORDER BY version_no) AS valid_to,
       sightings
FROM versions
