WITH RECURSIVE editions AS (
    SELECT url, (
        SELECT first(target ORDER BY pos) FROM absolute_links AS links
        WHERE links.capture_id = newest.capture_id AND href <> '' AND lower(text) = 'previous edition'
    ) AS predecessor
    FROM (
        SELECT url, capture_id FROM captures
        WHERE role = 'report' AND status = 200 AND html IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
    ) AS newest
), walks AS (
    SELECT url, [url] AS visited, predecessor, false AS looped FROM editions
    UNION ALL
    SELECT walks.url, list_append(visited, editions.url), editions.predecessor, list_contains(visited, editions.url)
    FROM walks
    JOIN editions ON editions.url = walks.predecessor
    WHERE NOT looped
)
SELECT url, if(looped, NULL, visited[-1]) AS oldest_url, if(looped, NULL, len(visited) - 1)::INT AS depth,
    if(looped, NULL, predecessor) AS missing_url
FROM walks
QUALIFY row_number() OVER (PARTITION BY url ORDER BY len(visited) DESC) = 1
