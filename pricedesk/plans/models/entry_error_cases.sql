-- The rows that score_entry_errors gives a score for.
WITH days AS (
    SELECT first(entry_id ORDER BY recorded_at, entry_id) AS first_id,
        first(price ORDER BY recorded_at, entry_id) AS entered, last(price ORDER BY recorded_at, entry_id) AS standing
    FROM price_history
    WHERE ordinal IN (0, 1, 2) AND run_date >= DATE '2023-09-01'
    GROUP BY feed_id, run_date, ordinal
)
SELECT first_id AS entry_id, 50 * abs(entered - standing) > standing AS wrong
FROM days
WHERE isfinite(entered) AND isfinite(standing) AND standing > 0
