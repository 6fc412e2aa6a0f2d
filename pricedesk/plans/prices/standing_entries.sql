-- The latest entry for each feed, day and marker.
SELECT * FROM price_history
QUALIFY row_number() OVER (PARTITION BY feed_id, run_date, ordinal ORDER BY recorded_at DESC, entry_id DESC) = 1
