SELECT capture_id, min(pos) AS pos, first(target ORDER BY pos) AS attachment_url, count(*)::INT AS n_links
FROM captures
JOIN absolute_links USING (capture_id)
WHERE role = 'report' AND href IS NOT NULL AND (contains(href, '.xlsx') OR contains(text, '.xlsx'))
GROUP BY capture_id
