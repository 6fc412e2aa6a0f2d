-- The standing entries that have a price to compute with.
SELECT *, date_trunc('month', run_date)::DATE AS month FROM standing_entries WHERE isfinite(price) AND price > 0
