WITH wanted AS (
    SELECT run_id, feed_id, run_date, capture_id, unnest([0, 1, 2]) AS tenor,
        coalesce(capture_id IN (SELECT capture_id FROM parse_range_lines WHERE mean IS NULL), false) AS malformed
    FROM source_manifest
    JOIN follow_links USING (run_id, category)
    WHERE category = 'Daily'
)
SELECT run_id, feed_id, run_date, tenor, if(malformed, NULL, mean) AS value,
    date_text AS reference_date, date_text AS actual_date,
    CASE WHEN malformed THEN 'malformed' WHEN mean IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM wanted
LEFT JOIN parse_range_lines USING (capture_id, tenor)
LEFT JOIN normalize_date USING (capture_id)
