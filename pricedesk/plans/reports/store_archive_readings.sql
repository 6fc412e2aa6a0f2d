WITH listed AS (
    SELECT capture_id,
        first(href ORDER BY pos) FILTER (text ILIKE '%Daily North America%') AS daily_href,
        first(href ORDER BY pos) FILTER (text ILIKE '%North America Aromatics - Benzene Contract Price%')
            AS monthly_href
    FROM extract_anchors
    WHERE capture_id IN (SELECT capture_id FROM captures WHERE role = 'listing')
    GROUP BY capture_id
), found AS (
    SELECT capture_id, href AS weekly_href FROM latest_issue WHERE place = 1
), attached AS (
    SELECT capture_id, href AS attachment_href FROM first_attachment JOIN extract_anchors USING (capture_id, pos)
), quoted AS (
    SELECT capture_id, list(mean ORDER BY tenor) AS means, bool_or(mean IS NULL) AS has_bad_number
    FROM parse_range_lines
    GROUP BY capture_id
)
SELECT capture_id, run_id, daily_href, weekly_href, monthly_href, attachment_href, date_text,
    means[1] AS m0, means[2] AS m1, means[3] AS m2, coalesce(has_bad_number, false) AS malformed, cents
FROM captures
LEFT JOIN listed USING (capture_id)
LEFT JOIN found USING (capture_id)
LEFT JOIN attached USING (capture_id)
LEFT JOIN quoted USING (capture_id)
LEFT JOIN normalize_date USING (capture_id)
LEFT JOIN first_price_match USING (capture_id)
WHERE role IN ('listing', 'search', 'report')
