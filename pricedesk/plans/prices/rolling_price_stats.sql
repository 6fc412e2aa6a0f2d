WITH days AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY feed_id, ordinal ORDER BY run_date)) AS log_return
    FROM valid_prices
    WHERE ordinal IN (0, 1, 2)
)
SELECT feed_id, ordinal, run_date, log_return, (count(*) OVER recent)::INT AS n_days, avg(price) OVER recent AS mean,
    min(price) OVER recent AS low, max(price) OVER recent AS high, stddev_samp(log_return) OVER recent AS volatility
FROM days
WINDOW recent AS (PARTITION BY feed_id, ordinal ORDER BY run_date RANGE INTERVAL 27 DAYS PRECEDING)
