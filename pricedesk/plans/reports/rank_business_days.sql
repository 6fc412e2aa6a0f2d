SELECT business_day, month, from_start, from_end, count(DISTINCT run_id) AS n_runs, count(DISTINCT feed_id) AS n_feeds
FROM business_calendar
LEFT JOIN runs ON run_date = business_day
WHERE month IN (SELECT date_trunc('month', run_date) FROM runs)
GROUP BY business_day, month, from_start, from_end
