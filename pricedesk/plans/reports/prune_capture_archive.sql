WITH evidence AS (
    SELECT 'page' AS kind, capture_id AS item_id FROM follow_links
    UNION
    SELECT 'page', last(capture_id ORDER BY fetched_at, capture_id)
    FROM captures
    WHERE role IN ('listing', 'search') AND run_id IN (SELECT run_id FROM runs)
    GROUP BY run_id, role
    UNION
    SELECT 'workbook', last(download_id ORDER BY fetched_at, download_id)
    FROM follow_links
    JOIN first_attachment USING (capture_id)
    JOIN workbooks ON workbooks.run_id = follow_links.run_id AND workbooks.url = attachment_url
    WHERE category = 'Weekly'
    GROUP BY follow_links.run_id
), items AS (
    SELECT 'page' AS kind, capture_id AS item_id, run_id, strlen(html) AS size, fetched_at FROM captures
    UNION
    SELECT 'workbook', download_id, run_id, octet_length(content), fetched_at FROM workbooks
)
SELECT kind, item_id, run_id, coalesce(size, 0) AS n_bytes,
    CASE WHEN is_used THEN 'evidence' WHEN fetched_at >= '2024-03-01' THEN 'recent' ELSE 'expired' END AS action
FROM items
LEFT JOIN (SELECT *, true AS is_used FROM evidence) USING (kind, item_id)
