-- The report captures with their text.
SELECT * EXCLUDE (html) FROM captures JOIN html_to_text USING (capture_id) WHERE role = 'report'
