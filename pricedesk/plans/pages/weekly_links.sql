-- The links of search captures that carry the weekly title.
SELECT capture_id, feed_id, pos, href, row_number() OVER (PARTITION BY capture_id ORDER BY pos) AS hit,
    coalesce(try_cast(regexp_extract(text, '(?i)issue ?(\d+)', 1) AS BIGINT), 0) AS issue,
    text ILIKE '%reissue%' OR text ILIKE '%revised%' AS is_reissue
FROM captures
JOIN extract_anchors USING (capture_id)
WHERE role = 'search' AND text ILIKE '%Global Aromatics - Weekly Market Report%'
