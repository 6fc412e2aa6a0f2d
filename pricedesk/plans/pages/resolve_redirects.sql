WITH RECURSIVE moves AS (
    SELECT url, if(status IN (301, 302, 303, 307), nullif(moved_to, ''), NULL) AS target
    FROM redirects
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY seen_at DESC, check_id DESC) = 1
), walks AS (
    SELECT url, [url] AS visited, false AS looped FROM moves
    UNION ALL
    SELECT walks.url, list_append(visited, target), list_contains(visited, target)
    FROM walks
    JOIN moves ON moves.url = visited[-1]
    WHERE target IS NOT NULL AND NOT looped
)
SELECT url, if(looped, NULL, visited[-1]) AS final_url, if(looped, NULL, len(visited) - 1)::INT AS hops, looped
FROM walks
QUALIFY row_number() OVER (PARTITION BY url ORDER BY len(visited) DESC) = 1
