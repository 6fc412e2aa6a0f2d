-- The monthly prices whose start is a readable date.
SELECT feed_id, run_date, price, try_strptime(reference_date, '%Y%m%d')::DATE AS start
FROM valid_prices
WHERE ordinal = 4 AND regexp_full_match(reference_date, '\d{8}') AND year(start) > 0
