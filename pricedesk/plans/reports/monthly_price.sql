SELECT run_id, feed_id, run_date, cents AS value, strftime(monthly_reference, '%Y%m%d') AS reference_date,
    date_text AS actual_date, if(cents IS NULL, 'missing', 'ok') AS status
FROM source_manifest
JOIN follow_links USING (run_id, category)
JOIN run_calendar USING (run_id, run_date)
LEFT JOIN first_price_match USING (capture_id)
LEFT JOIN normalize_date USING (capture_id)
WHERE category = 'Monthly'
