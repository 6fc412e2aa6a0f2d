SELECT feed_id, date_trunc('week', run_date)::DATE AS week_start, ordinal, marker, quote_no,
    max(price) FILTER (isfinite(price) AND isodow(run_date) = 1) AS mon,
    max(price) FILTER (isfinite(price) AND isodow(run_date) = 2) AS tue,
    max(price) FILTER (isfinite(price) AND isodow(run_date) = 3) AS wed,
    max(price) FILTER (isfinite(price) AND isodow(run_date) = 4) AS thu,
    max(price) FILTER (isfinite(price) AND isodow(run_date) = 5) AS fri
FROM standing_entries
LEFT JOIN markers USING (ordinal)
WHERE isodow(run_date) <= 5
GROUP BY feed_id, week_start, ordinal, marker, quote_no
