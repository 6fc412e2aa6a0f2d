WITH newest AS (
    SELECT run_id, role, capture_id FROM captures
    QUALIFY row_number() OVER (PARTITION BY run_id, role ORDER BY fetched_at DESC, capture_id DESC) = 1
), listed AS (
    SELECT * FROM newest JOIN extract_anchors USING (capture_id) WHERE role = 'listing'
), chosen AS (
    SELECT run_id, 'daily' AS cadence, first(href ORDER BY pos) AS href
    FROM listed WHERE text ILIKE '%Daily North America%' GROUP BY run_id
    UNION ALL
    SELECT run_id, 'monthly', first(href ORDER BY pos)
    FROM listed WHERE text ILIKE '%North America Aromatics - Benzene Contract Price%' GROUP BY run_id
    UNION ALL
    SELECT run_id, 'weekly', href FROM newest JOIN latest_issue USING (capture_id) WHERE place = 1
)
SELECT run_id, feed_id, run_date, cadence, if(href LIKE '/%', concat(site_root, href), nullif(href, '')) AS url
FROM (SELECT DISTINCT run_id, feed_id, run_date, unnest(['daily', 'weekly', 'monthly']) AS cadence FROM runs)
LEFT JOIN chosen USING (run_id, cadence)
LEFT JOIN feeds USING (feed_id)
