SELECT feed_id, run_date, ordinal, marker, quote_no, if(isfinite(price), price, NULL) AS price, reference_date,
    actual_date
FROM standing_entries
LEFT JOIN markers USING (ordinal)
