WITH RECURSIVE moves AS (
    SELECT regexp_extract(url, '^(?:[^:/?#]+:)?(?://[^/?#]*)?/app/([0-9]+)/', 1) AS old_id,
           regexp_extract(try(decode(location)), 'hub\.example/app/([0-9]+)/?$', 1) AS new_id
    FROM captures
    WHERE status = 302 AND old_id <> '' AND new_id <> '' AND old_id <> new_id
), links(a, b) AS (
    SELECT old_id, new_id FROM moves UNION SELECT new_id, old_id FROM moves
), reached(app_id, other_id) AS (
    SELECT a, b FROM links
    UNION
    SELECT app_id, b FROM reached JOIN links ON other_id = a
)
SELECT app_id, min(other_id) AS group_id, count(*) AS group_size,
       app_id NOT IN (SELECT old_id FROM moves) AS is_final
FROM reached
GROUP BY app_id
