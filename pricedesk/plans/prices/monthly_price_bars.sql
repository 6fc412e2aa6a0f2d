WITH bars AS (
    SELECT feed_id, ordinal, month, count(*)::INT AS n_days, arg_min(price, run_date) AS open, max(price) AS high,
        min(price) AS low, arg_max(price, run_date) AS close, avg(price) AS mean
    FROM valid_prices
    GROUP BY feed_id, ordinal, month
)
SELECT bars.*, bars.mean / earlier.mean AS mean_ratio
FROM bars
LEFT JOIN bars AS earlier
    ON earlier.feed_id = bars.feed_id AND earlier.ordinal = bars.ordinal
        AND earlier.month = bars.month - INTERVAL 1 MONTH
