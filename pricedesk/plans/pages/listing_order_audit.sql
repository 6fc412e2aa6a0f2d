WITH dated AS (
    SELECT capture_id, pos, coalesce(
        try_strptime(regexp_extract(text, '\d{1,2} [A-Za-z]{3} \d{4}'), '%d %b %Y')::DATE,
        try_cast(regexp_extract(text, '\d{4}-\d\d-\d\d') AS DATE)
    ) AS link_date
    FROM captures
    JOIN extract_anchors USING (capture_id)
    WHERE role = 'listing' AND text ILIKE '%Daily North America%'
)
SELECT capture_id, min(pos) AS first_pos, first(link_date ORDER BY pos) AS first_date,
    first(pos ORDER BY link_date DESC, pos) FILTER (link_date IS NOT NULL) AS newest_pos,
    max(link_date) AS newest_date, (newest_date - first_date)::INT AS days_behind
FROM dated
GROUP BY capture_id
