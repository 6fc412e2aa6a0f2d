WITH days AS (
    SELECT feed_id, date_trunc('month', run_date)::DATE AS month, ordinal,
        last(kept ORDER BY recorded_at, entry_id) FILTER (recorded_at < last_day(run_date) + 1) AS at_close,
        last(kept ORDER BY recorded_at, entry_id) AS in_the_end
    FROM (SELECT *, if(isfinite(price) AND price > 0, price, NULL) AS kept FROM price_history)
    GROUP BY feed_id, run_date, ordinal
)
SELECT feed_id, month, ordinal, count(at_close)::INT AS closing_days, count(in_the_end)::INT AS final_days,
    avg(at_close) AS closing_mean, avg(in_the_end) AS final_mean,
    (count(*) FILTER (at_close IS DISTINCT FROM in_the_end))::INT AS changed_days
FROM days
GROUP BY feed_id, month, ordinal
