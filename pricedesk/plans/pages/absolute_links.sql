-- The links of all captures, with the address that they lead to.
SELECT capture_id, pos, href, text, if(href LIKE '/%', concat(site_root, href), nullif(href, '')) AS target
FROM captures
JOIN extract_anchors USING (capture_id)
LEFT JOIN feeds USING (feed_id)
