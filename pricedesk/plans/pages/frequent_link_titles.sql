SELECT rtrim(regexp_extract(lower(text), '^[^0-9,]*'), ' -') AS title, count(*) AS n_links
FROM captures
JOIN extract_anchors USING (capture_id)
WHERE role = 'listing' AND title <> ''
GROUP BY title
QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
